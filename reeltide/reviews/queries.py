"""Review record queries over a data directory's standard tables."""

from pyspark.sql import DataFrame, SparkSession

from reeltide.markers import EXPORT_CRAWL_TIME
from reeltide.reviews.distinct import distinct_reviews, build_monthly_sketches
from reeltide.reviews.sightings import build_edit_history
from reeltide.reviews.typed import resolve_review_times, parse_review_fields
from reeltide.sources.outputs import write_and_reload
from reeltide.sources.tables import read_table


def parse_review_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sighting's review timestamp, resolving relative times against its crawl time."""
    return resolve_review_times(read_table(spark, data_dir, "raw_reviews"))


def normalize_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    crawl_time: str = EXPORT_CRAWL_TIME,
    store: str | None = None,
) -> DataFrame:
    """Parse the labelled reviews' timestamp, rating and polarity, and write them to ``store``."""
    return write_and_reload(
        parse_review_fields(
            read_table(spark, data_dir, "labelled_reviews"), crawl_time
        ),
        store,
    )


def review_edit_history(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build the version history of each review's text and rating, and write it to ``store``."""
    return write_and_reload(
        build_edit_history(read_table(spark, data_dir, "raw_reviews")), store
    )


def approx_distinct_reviews(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Estimate distinct reviews by title and month, writing the sketches to ``store``."""
    sketches_df = build_monthly_sketches(read_table(spark, data_dir, "raw_reviews"))
    return distinct_reviews(write_and_reload(sketches_df, store))
