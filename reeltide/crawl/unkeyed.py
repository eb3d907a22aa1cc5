"""Deduplicate reviews across crawls when the site provides no review id.

The composite key is the page link, text, rating and ``copy_no``, which distinguishes identical
reviews. ``copy_no`` counts from the end of the list, because new reviews appear at the top.
An edited review is treated as a new one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from reeltide.functions.times import parse_review_time, classify_time_format

REVIEW_KEY_COLUMNS = ("link", "review_contents", "review_rating", "copy_no")


def extract_sightings(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per review, in the schema used by ``merge_sightings``."""
    exploded = batches.select("*", posexplode("reviews").alias("position", "review"))
    reviews = exploded.filter(col("review").isNotNull()).select("*", "review.*")
    duplicates_window = Window.partitionBy(
        "batch_id", "review_contents", "review_rating"
    )
    raw_time = col("review_timestamp")
    parsed_time = parse_review_time(raw_time, col("crawled_at"))

    def with_sort_key(value: Column) -> Column:
        return struct("crawled_at", "batch_id", value.alias("value"))

    time_columns = [
        when(
            classify_time_format(raw_time, col("time")) == fmt,
            with_sort_key(col("time")),
        ).alias(fmt)
        for fmt in ("absolute", "relative")
    ]
    copy_no = row_number().over(duplicates_window.orderBy(desc("position")))
    return reviews.withColumns({"copy_no": copy_no, "time": parsed_time}).select(
        *REVIEW_KEY_COLUMNS,
        with_sort_key(col("movie_title")).alias("title"),
        *time_columns,
        lit(1).cast("bigint").alias("sightings"),
        col("crawled_at").alias("first_seen"),
    )


def merge_sightings(rows: DataFrame) -> DataFrame:
    """Merge rows by review key, keeping the last title, last absolute and first relative time."""
    agg_funcs = {
        "title": F.max,
        "absolute": F.max,
        "relative": F.min,
        "sightings": F.sum,
        "first_seen": F.min,
    }
    return rows.groupBy(*REVIEW_KEY_COLUMNS).agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )


def resolve_merged_reviews(merged: DataFrame) -> DataFrame:
    """Flatten merged reviews, preferring absolute times because "N hours ago" is rounded."""
    return merged.select(
        *REVIEW_KEY_COLUMNS,
        col("title.value").alias("movie_title"),
        coalesce("absolute.value", "relative.value").alias("review_time"),
        "sightings",
        "first_seen",
        col("title.crawled_at").alias("last_seen"),
    )
