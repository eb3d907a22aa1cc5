"""Review streaming jobs. Each writes its tables under ``store`` and returns the main one."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reeltide.films.features import (
    merge_period_sums,
    compute_period_sums,
    compute_title_features,
)
from reeltide.films.waves import aggregate_fixed_windows, unite_waves
from reeltide.functions.tallies import (
    sum_tallies,
    build_metric_columns,
    mean_rating,
    merge_rating_tallies,
    build_tally_aggregates,
)
from reeltide.language.lexicon import Lexicon
from reeltide.language.scoring import TEXT_COLUMN, label
from reeltide.markers import EXPORT_CRAWL_TIME
from reeltide.reviews.typed import SIGHTING_KEYS, filter_titled, parse_review_fields
from reeltide.sources.deliveries import CsvSettings
from reeltide.sources.inputs import read_catalog
from reeltide.sources.ledger import Ledger, open_changelog_table
from reeltide.sources.store import UpsertTable
from reeltide.sources.timed_log import TimeRangeLoadLog
from reeltide.streaming.feed import ParquetFileSource


def label_stream(
    spark: SparkSession, *, feed: ParquetFileSource, lexicon: str, store: str
) -> DataFrame:
    """Label incoming raw reviews, deduplicating sightings however late a duplicate arrives."""
    sentiment_lexicon = Lexicon.read(spark, lexicon)
    labelled_table = TimeRangeLoadLog(spark, f"{store}/labelled", "crawled_at")

    def label_and_append(load_id: str, batch_df: DataFrame) -> None:
        new_rows = batch_df.dropDuplicates(list(SIGHTING_KEYS))
        time_range = labelled_table.span_of(batch_df)
        # Duplicates share the original's crawl time, so only that time range needs to be read.
        if (existing_rows := labelled_table.during(time_range)) is not None:
            new_rows = new_rows.join(
                existing_rows, list(SIGHTING_KEYS), "left_anti"
            ).select(*batch_df.columns)
        labelled_table.append(load_id, label(new_rows, sentiment_lexicon), time_range)

    feed.run(feed.read(spark, "raw_reviews"), store, label_and_append)
    return labelled_table.log.read()


def feature_stream(
    spark: SparkSession,
    *,
    feed: ParquetFileSource,
    catalog: str,
    store: str,
    crawl_time: str = EXPORT_CRAWL_TIME,
    csv: CsvSettings = CsvSettings(),
) -> DataFrame:
    """Incrementally update each reviewed title's release features as labelled reviews arrive."""
    catalog_df = read_catalog(spark, catalog, csv)
    period_sums_table = UpsertTable(spark, f"{store}/features", merge_period_sums)

    def upsert_period_sums(load_id: str, batch_df: DataFrame) -> None:
        period_sums_table.add_merged(load_id, compute_period_sums(batch_df, catalog_df))

    reviews = parse_review_fields(
        feed.read(spark, "labelled_reviews"), crawl_time
    ).drop(TEXT_COLUMN)
    feed.run(reviews, store, upsert_period_sums)
    return compute_title_features(period_sums_table.read())


def daily_sentiment_stream(
    spark: SparkSession,
    *,
    feed: ParquetFileSource,
    lexicon: str,
    store: str,
    late_after_days: int = 7,
) -> DataFrame:
    """Maintain daily metrics per title, using the earliest sighting of each review.

    Reviews first crawled over ``late_after_days`` after being written go to the ``late_reviews``
    table instead. If an earlier sighting arrives, the review is retracted and inserted again.
    """
    sentiment_lexicon = Lexicon.read(spark, lexicon)
    first_sightings = Ledger(
        spark, f"{store}/reviews", "review_id", "crawled_at", latest=False
    )
    daily_keys = ["movie_title", "review_date"]
    group_keys = [*daily_keys, "rating"]
    daily_table = UpsertTable(
        spark, f"{store}/daily", lambda df: df.groupBy(*group_keys).agg(*sum_tallies())
    )
    late_table = get_late_reviews_table(spark, store)
    is_late = col("crawled_at") > col("review_time") + lit(timedelta(late_after_days))

    def compute_daily_deltas(changes: DataFrame) -> DataFrame:
        on_time_changes = filter_titled(changes).filter(~is_late)
        dated_changes = on_time_changes.withColumn(
            "review_date", col("review_time").cast("date")
        )
        return dated_changes.groupBy(*group_keys).agg(
            *build_tally_aggregates(signed=True)
        )

    def update_tables(load_id: str, batch_df: DataFrame) -> None:
        typed_reviews = parse_review_fields(
            label(batch_df, sentiment_lexicon), col("crawled_at")
        )
        first_sightings.record(
            load_id,
            typed_reviews.withColumn(TEXT_COLUMN, when(is_late, col(TEXT_COLUMN))),
        )
        first_sightings.post(daily_table, compute_daily_deltas)
        first_sightings.post(
            late_table, lambda changes: filter_titled(changes).filter(is_late)
        )

    feed.run(feed.read(spark, "raw_reviews"), store, update_tables)
    daily_totals = merge_rating_tallies(daily_table.read(), daily_keys).filter(
        col("reviews") > 0
    )
    count_columns = "reviews", "positive", "negative"
    return daily_totals.select(
        *daily_keys, *count_columns, mean_rating().alias("mean_rating")
    )


def get_late_reviews_table(spark: SparkSession, store: str) -> UpsertTable:
    """Return the side output table where ``daily_sentiment_stream`` writes late reviews."""
    return open_changelog_table(spark, f"{store}/late_reviews")


def wave_stream(
    spark: SparkSession,
    *,
    feed: ParquetFileSource,
    store: str,
    min_reviews: int = 3,
    crawl_time: str = EXPORT_CRAWL_TIME,
) -> DataFrame:
    """Maintain each title's review waves (sessions). A late review can merge two stored waves."""
    waves_table = UpsertTable(spark, f"{store}/waves", unite_waves)
    reviews = parse_review_fields(
        feed.read(spark, "labelled_reviews"), crawl_time
    ).drop(TEXT_COLUMN)
    feed.run(
        reviews,
        store,
        lambda load_id, batch_df: waves_table.upsert(
            load_id, aggregate_fixed_windows(batch_df)
        ),
    )
    qualifying_waves = waves_table.read().filter(col("reviews") >= min_reviews)
    return qualifying_waves.select(
        "movie_title", "wave_start", "wave_end", *build_metric_columns()
    )
