"""Approximate distinct review counts across crawls, using mergeable theta sketches.

The sketches are exact up to 8,192 reviews, with about 1% error beyond that. Their union depends
only on the set of reviews seen, so duplicates and input order do not affect it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from reeltide.reviews.typed import filter_titled

_LOG2_SKETCH_SIZE = 13
_GROUP_LEVELS = ["film_month", "film", "month", "all"]


def build_monthly_sketches(sightings_df: DataFrame) -> DataFrame:
    """Compute the sighting count and a sketch of review IDs per title and crawl month."""
    crawl_month = trunc(col("crawled_at").cast("date"), "month").alias("crawl_month")
    return (
        filter_titled(sightings_df)
        .groupBy("movie_title", crawl_month)
        .agg(
            count("*").alias("sightings"),
            theta_sketch_agg("review_id", _LOG2_SKETCH_SIZE).alias("review_ids"),
        )
    )


def distinct_reviews(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches across runs into distinct counts by (title, month), title, month and overall."""
    merged_sketch = theta_union_agg("review_ids", _LOG2_SKETCH_SIZE)
    cube_df = sketches_df.cube("movie_title", "crawl_month").agg(
        get(lit(_GROUP_LEVELS), grouping_id().cast("int")).alias("group_level"),
        F.sum("sightings").alias("sightings"),
        theta_sketch_estimate(merged_sketch).alias("distinct_reviews"),
    )
    return cube_df.select(
        "group_level", "movie_title", "crawl_month", "sightings", "distinct_reviews"
    )
