"""Plan which film pages the next crawl should fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from reeltide.crawl.collection import find_candidate_links, read_linked_pages
from reeltide.crawl.site import film_details
from reeltide.crawl.snapshots import FetchIndex
from reeltide.films.catalog import get_distinct_titles, filter_dated_titles
from reeltide.functions.times import TWO_WEEKS_DAYS, release_cutoff
from reeltide.markers import KOREA
from reeltide.operators.joins import lookup_join
from reeltide.sources.scratch import materialize


def find_links_to_fetch(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find candidate links for catalog titles, from searches on any host, that still need fetching.

    ``reason`` is ``never_fetched``, ``failed`` or, for Korean films only, ``unexpanded`` (not all
    reviews were loaded) or ``too_early`` (fetched before the two-week cutoff in ``not_before``).
    """
    index = FetchIndex(snapshots)
    candidates = find_candidate_links(get_distinct_titles(catalog), index, origin=None)
    links = materialize(
        candidates.groupBy("link").agg(F.min("movie_title").alias("movie_title"))
    )
    pages = read_linked_pages(links, index, film_details).drop("movie_title")
    attempts = snapshots.groupBy(col("url").alias("link")).agg(
        count("*").alias("attempts")
    )
    complete_at = release_cutoff(F.max("release_date"), TWO_WEEKS_DAYS).alias(
        "complete_at"
    )
    cutoffs = filter_dated_titles(catalog).groupBy("movie_title").agg(complete_at)

    is_korean = col("country") == KOREA
    reason = (
        when(col("attempts").isNull(), "never_fetched")
        .when(col("fetched_at").isNull(), "failed")
        .when(is_korean & col("more_button").isNotNull(), "unexpanded")
        .when(is_korean & (col("fetched_at") < col("complete_at")), "too_early")
    )
    return (
        lookup_join(links, cutoffs, ["movie_title"], "left")
        .join(attempts, "link", "left")
        .join(pages, "link", "left")
        .filter(reason.isNotNull())
        .select(
            "link",
            "movie_title",
            reason.alias("reason"),
            zeroifnull("attempts").alias("attempts"),
            when(reason == "too_early", col("complete_at")).alias("not_before"),
        )
    )
