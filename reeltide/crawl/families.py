"""Cluster titles connected by search results, such as sequels and similar names, into families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, explode

from reeltide.crawl.site import SEARCH_PAGE
from reeltide.crawl.snapshots import FetchIndex
from reeltide.operators.components import connected_components
from reeltide.operators.extraction import extract_fields
from reeltide.operators.joins import lookup_join


def cluster_related_titles(snapshots: DataFrame) -> DataFrame:
    """Label each query or hit title with its connected component's smallest title and size."""
    index = FetchIndex(snapshots)
    current = index.current.select("snapshot_id", "search_query")
    searches = index.read_searches(
        current, lambda pages: extract_fields(pages, SEARCH_PAGE)
    )
    hit_titles = F.filter("items", lambda hit: hit["href"].isNotNull())["title"]
    edges = searches.select(
        "search_query",
        explode(array_append(hit_titles, col("search_query"))).alias("title"),
    )
    members = connected_components(edges).toDF("title", "family_title")
    sizes = members.groupBy("family_title").agg(count("*").alias("family_size"))
    return lookup_join(members, sizes, ["family_title"]).select(
        *members.columns, "family_size"
    )
