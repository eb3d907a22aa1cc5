"""Audit a crawl for missing titles and reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    min_by,
    size,
    when,
    zeroifnull,
)

from reeltide.crawl.collection import (
    find_candidate_links,
    select_link_per_title,
    read_linked_pages,
)
from reeltide.crawl.site import PLACEHOLDERS, film_details, read_films
from reeltide.crawl.snapshots import (
    FetchIndex,
    filter_film_pages,
    filter_usable_fetches,
)
from reeltide.markers import KOREA
from reeltide.operators.joins import lookup_join
from reeltide.sources.scratch import materialize


def summarize_title_outcomes(titles: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the crawl outcome, review count and failed fetch count for each requested title."""
    index = FetchIndex(snapshots)
    links = materialize(
        select_link_per_title(find_candidate_links(titles, index)).drop("candidates")
    )
    search_counts = index.current.groupBy(
        col("search_query").alias("movie_title")
    ).count()
    outcome = (
        when(col("link").isNull() & (col("count") > 0), "no_match")
        .when(col("link").isNull(), "no_search_page")
        .when(col("country").isNull(), "no_film_page")
        .when(col("country") != KOREA, "not_korean")
        .when(col("review_items") == 0, "no_reviews")
        .otherwise("collected")
    )
    review_count = when(col("country") == KOREA, col("review_items")).otherwise(0)
    return (
        titles.join(search_counts, "movie_title", "left")
        .join(_join_film_details(links, index), "movie_title", "left")
        .join(_count_failures_per_title(links, index), "movie_title", "left")
        .select(
            "movie_title",
            "link",
            outcome.alias("outcome"),
            review_count.alias("reviews"),
            zeroifnull("failed_fetches").alias("failed_fetches"),
        )
    )


def find_pages_to_refetch(outcomes: DataFrame) -> DataFrame:
    """Return the searches (null ``link``) and film links that have no usable page.

    Expects the output of ``summarize_title_outcomes``.
    """
    page_kind = when(col("link").isNull(), "search").otherwise("film")
    missing = outcomes.filter(col("outcome").isin("no_search_page", "no_film_page"))
    return missing.select(
        page_kind.alias("page_kind"), "movie_title", "link", "failed_fetches"
    )


def find_displaced_films(titles: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find Korean films skipped because another film with the same title was selected."""
    index = FetchIndex(snapshots)
    candidates = materialize(
        _join_film_details(materialize(find_candidate_links(titles, index)), index)
    )
    selected = candidates.groupBy("movie_title").agg(
        F.min("link").alias("chosen_link"),
        min_by("country", "link").alias("chosen_country"),
    )
    non_korean = selected.filter(~col("chosen_country").eqNullSafe(KOREA))
    return lookup_join(
        candidates.filter(col("country") == KOREA), non_korean, ["movie_title"]
    ).select(
        "movie_title",
        col("link").alias("korean_link"),
        "chosen_link",
        "chosen_country",
        col("review_items").alias("lost_reviews"),
    )


def compute_extraction_health(snapshots: DataFrame) -> DataFrame:
    """Count the film pages and reviews missing an expected element, per fetch date.

    A spike in one count indicates that the site changed its markup. ``unexpanded`` pages were
    stored before all their reviews had been loaded.
    """

    def count_pages_missing(field: str) -> Column:
        return count_if(col(field) == PLACEHOLDERS[field])

    def count_items_missing(field: str) -> Column:
        present = F.filter(
            col("items")[field], lambda value: value != PLACEHOLDERS[field]
        )
        return F.sum(size("items") - size(present))

    fetch_date = col("fetched_at").cast("date").alias("fetch_date")
    films = read_films(
        filter_film_pages(filter_usable_fetches(snapshots)).select(fetch_date, "html")
    )
    return films.groupBy("fetch_date").agg(
        count("*").alias("film_pages"),
        count_pages_missing("movie_title").alias("no_title"),
        count_pages_missing("country").alias("no_country"),
        count("more_button").alias("unexpanded"),
        F.sum(size("items")).alias("review_items"),
        count_items_missing("review_contents").alias("no_text"),
        count_items_missing("review_rating").alias("no_rating"),
        count_items_missing("review_timestamp").alias("no_time"),
    )


def _count_failures_per_title(links: DataFrame, index: FetchIndex) -> DataFrame:
    """Count failed fetches of each title's search or link. A fetch matching both counts once."""
    failures = lookup_join(
        index.failures, links.withColumnRenamed("link", "url"), ["url"], "left"
    )
    affected_titles = array_distinct(
        array_compact(array("search_query", "movie_title"))
    )
    titles = failures.select(explode(affected_titles).alias("movie_title"))
    return titles.groupBy("movie_title").agg(count("*").alias("failed_fetches"))


def _join_film_details(links: DataFrame, index: FetchIndex) -> DataFrame:
    details = read_linked_pages(links, index, film_details)
    return lookup_join(
        links, details["link", "country", "review_items"], ["link"], "left"
    )
