"""Resolve requested titles to film pages via search results and extract their reviews.

Pages are filtered before parsing, since parsing is the expensive step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reeltide.crawl.site import (
    filter_by_country,
    read_films,
    relative_hits,
    explode_review_items,
)
from reeltide.crawl.snapshots import FetchIndex, PageReader
from reeltide.functions.links import to_absolute_url, extract_origin, to_review_page_url
from reeltide.markers import KOREA, SITE_ORIGIN
from reeltide.operators.joins import lookup_join
from reeltide.schemas import SCRAPED_FIELDS

COLLECTED_COLUMNS = ("wanted_title", "link", "position", *SCRAPED_FIELDS)


def get_distinct_links(hits: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``movie_title`` and review page ``link`` in the search hits."""
    link = to_review_page_url(col("link"))
    pairs = hits.select(col("title").alias("movie_title"), link.alias("link"))
    return pairs.filter(col("link").isNotNull()).distinct()


def find_candidate_links(
    titles: DataFrame, index: FetchIndex, origin: str | None = SITE_ORIGIN
) -> DataFrame:
    """Find review page links in the search results for ``titles``, which must be distinct.

    Only the latest usable search pages are read. A hit is matched on its own title, regardless of
    which requested title was searched for. Links are resolved against ``origin``, or against the
    search page's origin if it is None.
    """
    queries = titles.withColumnRenamed("movie_title", "search_query")
    searches = lookup_join(index.current, queries, ["search_query"]).select(
        "snapshot_id", "url"
    )
    link = to_absolute_url(
        col("href"), extract_origin(col("url")) if origin is None else origin
    )
    hits = index.read_searches(searches, relative_hits).withColumn("link", link)
    return lookup_join(get_distinct_links(hits), titles, ["movie_title"])


def select_link_per_title(candidates: DataFrame) -> DataFrame:
    """Select each title's smallest ``link`` by code point, for determinism, and count candidates."""
    return candidates.groupBy("movie_title").agg(
        F.min("link").alias("link"), count("*").alias("candidates")
    )


def read_linked_pages(
    links: DataFrame, index: FetchIndex, reader: PageReader
) -> DataFrame:
    """Parse the latest usable film page once for each distinct link."""
    current = index.current.withColumnRenamed("url", "link")
    linked = current.join(links.select("link").distinct(), "link", "left_semi")
    return index.read_films(linked.select("snapshot_id", "link", "fetched_at"), reader)


def join_film_pages(links: DataFrame, index: FetchIndex) -> DataFrame:
    """Left-join each ``wanted_title`` and link to its parsed film page."""
    requested = links.select(col("movie_title").alias("wanted_title"), "link")
    return lookup_join(
        requested, read_linked_pages(links, index, read_films), ["link"], "left"
    )


def extract_collected_reviews(visits: DataFrame, country: str = KOREA) -> DataFrame:
    """Extract reviews of visited films from ``country``. ``crawled_at`` is the page fetch time."""
    items = explode_review_items(filter_by_country(visits, country))
    return items.select(*COLLECTED_COLUMNS, col("fetched_at").alias("crawled_at"))


def get_skipped_visits(visits: DataFrame, country: str = KOREA) -> DataFrame:
    """Return the ``url`` and ``reason`` for each link that ``extract_collected_reviews`` skips."""
    page_country = col("country")
    reason = when(page_country.isNull(), "no_film_page").otherwise("other_country")
    skipped = visits.filter(~page_country.eqNullSafe(country))
    return skipped.select(
        col("link").alias("url"), reason.alias("reason"), "wanted_title"
    )
