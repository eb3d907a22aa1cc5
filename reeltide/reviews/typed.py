"""Parse scraped review text into the typed columns used by every analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.functions.numbers import parse_rating
from reeltide.functions.sentiment import label_to_polarity
from reeltide.functions.times import (
    local_time_literal,
    parse_review_time,
    classify_time_format,
)
from reeltide.markers import EXPORT_CRAWL_TIME
from reeltide.sources.tables import read_table

# Identifies one crawl of a review. Rows with the same values in these columns are duplicates.
SIGHTING_KEYS = ("review_id", "crawled_at")


def parse_review_fields(
    labelled_df: DataFrame, crawl_time: str | Column = EXPORT_CRAWL_TIME
) -> DataFrame:
    """Replace the raw timestamp, rating and label with ``review_time``, ``rating``, ``polarity``.

    ``crawl_time`` is the reference for relative timestamps: an ISO string, or a column if it varies
    by row. Unparseable values become null, and no rows are dropped.
    """
    reference_time = (
        local_time_literal(crawl_time) if isinstance(crawl_time, str) else crawl_time
    )
    typed_columns = {
        "review_time": parse_review_time(col("review_timestamp"), reference_time),
        "rating": parse_rating(col("review_rating")),
        "polarity": label_to_polarity(col("sentiment")),
    }
    return labelled_df.withColumns(typed_columns).drop(
        "review_timestamp", "review_rating", "sentiment"
    )


def read_typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled reviews in ``data_dir`` and parse them into typed columns."""
    return parse_review_fields(read_table(spark, data_dir, "labelled_reviews"))


def read_reviews_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the typed reviews and the release catalog, the two inputs of most analyses."""
    return read_typed_reviews(spark, data_dir), read_table(
        spark, data_dir, "film_catalog"
    )


def filter_titled(df: DataFrame) -> DataFrame:
    """Drop rows with a null title, since they can't be matched to a film."""
    return df.filter(col("movie_title").isNotNull())


def resolve_review_times(reviews_df: DataFrame) -> DataFrame:
    """Return deduplicated crawl records with the parsed review time and its original format."""
    raw_timestamp = col("review_timestamp")
    return (
        reviews_df.withColumn(
            "review_time", parse_review_time(raw_timestamp, col("crawled_at"))
        )
        .withColumn(
            "time_form", classify_time_format(raw_timestamp, col("review_time"))
        )
        .select(*SIGHTING_KEYS, "review_time", "time_form")
        .distinct()
    )
