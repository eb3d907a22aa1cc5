"""Measure the delay between discovering a link in a search and fetching its page."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    lit,
    transform,
    when,
)

from reeltide.crawl.site import SEARCH_PAGE
from reeltide.crawl.snapshots import FETCH_ORDER, filter_film_pages, filter_search_pages
from reeltide.functions.links import to_absolute_url, to_review_page_url
from reeltide.operators.extraction import extract_fields
from reeltide.operators.running import min_after, with_running_aggregates


def build_link_events(pages: DataFrame) -> DataFrame:
    """Build events from usable pages: one per distinct link in a search and one per film fetch."""
    searches = extract_fields(
        filter_search_pages(pages).select(*FETCH_ORDER, "html"), SEARCH_PAGE
    )
    hrefs = array_compact("items.href")
    links = transform(hrefs, lambda href: to_review_page_url(to_absolute_url(href)))
    discoveries = searches.select(
        *FETCH_ORDER, explode(array_distinct(links)), lit(False)
    )
    fetches = filter_film_pages(pages).select(*FETCH_ORDER, "url", lit(True))
    return discoveries.union(fetches).toDF(*FETCH_ORDER, "link", "is_fetch")


def match_fetches(events: DataFrame, max_delay: timedelta) -> DataFrame:
    """Match each link discovery to the first fetch at or after it, if within ``max_delay``.

    Uses a running aggregate over each link's ordered events to avoid a pairwise join.
    """
    event_time = col("fetched_at")
    next_fetch = {"next_fetch": min_after(when(col("is_fetch"), event_time))}
    timeline = with_running_aggregates(
        events, ["link"], ["fetched_at", "is_fetch", "snapshot_id"], next_fetch
    )
    fetch_time = when(
        col("next_fetch") <= event_time + lit(max_delay), col("next_fetch")
    )
    return timeline.filter(~col("is_fetch")).select(
        "snapshot_id",
        "link",
        event_time.alias("searched_at"),
        fetch_time.alias("film_fetched_at"),
    )


def earliest_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches, keeping the earliest fetch for each link discovery."""
    earliest = F.min("film_fetched_at").alias("film_fetched_at")
    return matches.groupBy("snapshot_id", "link", "searched_at").agg(earliest)
