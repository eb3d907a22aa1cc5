"""Page snapshot streaming jobs. Each writes its tables under ``store`` and returns the main one."""

from datetime import timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, window

from reeltide.crawl.delays import earliest_matches, build_link_events, match_fetches
from reeltide.crawl.site import filter_by_country, read_films, explode_review_items
from reeltide.crawl.snapshots import (
    FAILURE_OUTCOMES,
    filter_failed_fetches,
    filter_film_pages,
    classify_fetches,
    filter_usable_fetches,
)
from reeltide.functions.times import parse_review_time, seconds_between
from reeltide.markers import KOREA
from reeltide.operators.joins import lookup_join
from reeltide.operators.picking import latest_per_key
from reeltide.reviews.sightings import with_first_last_seen
from reeltide.sources.store import LoadLog, UpsertTable
from reeltide.sources.timed_log import TimeRange, TimeRangeLoadLog
from reeltide.streaming.feed import ParquetFileSource

_PAGE_REVIEW_COLUMNS = (
    "url",
    "item_id",
    "movie_title",
    "review_contents",
    "review_rating",
    "review_time",
)


def page_review_stream(
    spark: SparkSession, *, feed: ParquetFileSource, store: str, country: str = KOREA
) -> DataFrame:
    """Maintain the latest version of every review ever seen on one country's film pages.

    Failed fetches are written to the ``failed_fetches`` table with their failure reason.
    """
    failure_log = LoadLog(spark, f"{store}/failed_fetches")

    def get_latest_versions(items: DataFrame) -> DataFrame:
        order_by = ["last_seen", "snapshot_id", -col("position")]
        return latest_per_key(
            items, ["url", "item_id"], order_by, first_seen=F.min("first_seen")
        )

    reviews_table = UpsertTable(spark, f"{store}/reviews", get_latest_versions)

    def upsert_reviews(load_id: str, batch_df: DataFrame) -> None:
        failure_log.append(load_id, filter_failed_fetches(batch_df))
        films = read_films(
            filter_film_pages(filter_usable_fetches(batch_df)).drop(
                "search_query", "status"
            )
        )
        review_time = parse_review_time(col("review_timestamp"), col("fetched_at"))
        items = explode_review_items(filter_by_country(films, country)).withColumn(
            "review_time", review_time
        )
        review_versions = items.select(
            *_PAGE_REVIEW_COLUMNS, "snapshot_id", "position", "fetched_at"
        )
        reviews_table.upsert(
            load_id, with_first_last_seen(review_versions, "fetched_at")
        )

    feed.run(feed.read(spark, "page_snapshots"), store, upsert_reviews)
    return reviews_table.read().drop("snapshot_id", "position")


def fetch_health_stream(
    spark: SparkSession,
    *,
    feed: ParquetFileSource,
    store: str,
    min_fetches: int = 5,
    max_failure_share: float = 0.25,
) -> DataFrame:
    """Count fetches and failures per one-hour window (15-minute slide) and flag high failure rates.

    The state is 192 rows per day of crawling regardless of volume, so Spark can retain all of it.
    """
    failure_counts = [
        count_if(col("outcome") == reason).alias(reason) for reason in FAILURE_OUTCOMES
    ]
    total_fetches = col("fetches")
    total_failures = sum(map(col, FAILURE_OUTCOMES))
    health_metrics = (
        classify_fetches(feed.read(spark, "page_snapshots"))
        .groupBy(window("fetched_at", "1 hour", "15 minutes"), "page_kind")
        .agg(count("*").alias("fetches"), *failure_counts)
        .select(
            col("window.start").alias("window_start"),
            "page_kind",
            "fetches",
            *FAILURE_OUTCOMES,
        )
        .withColumn(
            "alert",
            (total_fetches >= min_fetches)
            & (total_failures > max_failure_share * total_fetches),
        )
    )
    keep_highest_count = partial(
        latest_per_key, keys=["window_start", "page_kind"], order=["fetches"]
    )
    health_table = UpsertTable(spark, f"{store}/health", keep_highest_count)

    def upsert_windows(_: str, updated_windows: DataFrame) -> None:
        # A replayed batch must be recomputed to restore Spark's state, so it gets a new load id.
        # Writing it twice is safe: counts only increase, and the merge keeps the highest.
        health_table.add_merged(uuid4().hex, updated_windows)

    feed.run(health_metrics, store, upsert_windows)
    return health_table.read()


def fetch_delay_stream(
    spark: SparkSession, *, feed: ParquetFileSource, store: str, hours: int = 24
) -> DataFrame:
    """Match each search result link to the first fetch of its page within ``hours``.

    Either event may arrive first. Each batch rematches only its own links, around its time range.
    """
    event_log = TimeRangeLoadLog(spark, f"{store}/events", "fetched_at")
    matches_table = UpsertTable(spark, f"{store}/matches", earliest_matches)
    max_delay = timedelta(hours=hours)

    def upsert_matches(load_id: str, batch_df: DataFrame) -> None:
        time_range = event_log.span_of(batch_df)
        event_log.append(
            load_id, build_link_events(filter_usable_fetches(batch_df)), time_range
        )
        batch_links = (
            event_log.log.read(event_log.log.loads()[-1:]).select("link").distinct()
        )
        candidate_events = event_log.during(
            TimeRange(time_range.start - max_delay, time_range.end + max_delay)
        )
        matches_table.add_merged(
            load_id,
            match_fetches(
                lookup_join(candidate_events, batch_links, ["link"]), max_delay
            ),
        )

    feed.run(feed.read(spark, "page_snapshots"), store, upsert_matches)
    delay = floor(seconds_between(col("searched_at"), col("film_fetched_at")))
    return matches_table.read().withColumn("delay_seconds", delay.cast("bigint"))
