"""Data quality checks for reviews that would break, distort or drop out of the feature table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    size,
    when,
)

from reeltide.functions.numbers import parse_rating
from reeltide.functions.times import parse_review_time
from reeltide.markers import NO_TEXT, NO_TITLE
from reeltide.operators.joins import lookup_join
from reeltide.operators.picking import filter_without_pushdown
from reeltide.operators.thinning import split_by_bloom_filter
from reeltide.reviews.typed import SIGHTING_KEYS

MIN_RATING = 0.0
MAX_RATING = 10.0


def find_invalid_rows(reviews_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return invalid rows unchanged, with their failed checks (``defects``) and ``copies`` count."""
    catalog_titles_df = (
        catalog_df.select("movie_title").distinct().withColumn("_listed", lit(True))
    )
    title = col("movie_title")
    text = col("review_contents")
    rating = parse_rating(col("review_rating"))
    is_untitled = title.isNull() | (title == NO_TITLE)
    checks = {
        "no_title": is_untitled,
        "unlisted_title": ~is_untitled & col("_listed").isNull(),
        "no_text": text.isNull() | text.isin("", NO_TEXT),
        "no_rating": rating.isNull(),
        "rating_range": ~rating.between(MIN_RATING, MAX_RATING),
        "no_time": parse_review_time(
            col("review_timestamp"), col("crawled_at")
        ).isNull(),
        "repeated": col("copies") > 1,
    }
    defects = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    joined_df = lookup_join(
        _deduplicate_with_counts(reviews_df), catalog_titles_df, ["movie_title"], "left"
    )
    checked_df = joined_df.select(
        *reviews_df.columns, "copies", defects.alias("defects")
    )
    return filter_without_pushdown(checked_df, size("defects") > 0)


def explode_defects(invalid_df: DataFrame) -> DataFrame:
    """Return one row per crawl record and defect."""
    return invalid_df.select(
        *SIGHTING_KEYS, explode("defects").alias("defect"), "copies"
    )


def _deduplicate_with_counts(reviews_df: DataFrame) -> DataFrame:
    """Deduplicate and count rows, checking keys first to avoid shuffling unique rows' text."""
    duplicate_keys_df = (
        reviews_df.groupBy(*SIGHTING_KEYS).count().filter(col("count") > 1)
    )
    candidates_df, unique_df = split_by_bloom_filter(
        reviews_df, duplicate_keys_df, SIGHTING_KEYS
    )
    deduplicated_df = candidates_df.groupBy(*reviews_df.columns).agg(
        count("*").alias("copies")
    )
    return deduplicated_df.unionByName(unique_df.withColumn("copies", lit(1)))
