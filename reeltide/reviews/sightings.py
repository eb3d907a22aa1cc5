"""Derive a review's current state and edit history from its sightings (per-crawl records)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from reeltide.operators.joins import transform_with_hot_key_split
from reeltide.operators.picking import latest_per_key
from reeltide.operators.running import (
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from reeltide.reviews.typed import SIGHTING_KEYS

_VERSIONED_COLUMNS = ("review_contents", "review_rating")


def with_first_last_seen(
    sightings_df: DataFrame, timestamp_col: str = "crawled_at"
) -> DataFrame:
    """Replace ``timestamp_col`` with equal ``first_seen`` and ``last_seen`` columns for merging."""
    seen_columns = dict.fromkeys(["first_seen", "last_seen"], col(timestamp_col))
    return sightings_df.withColumns(seen_columns).drop(timestamp_col)


def merge_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate by review ID, keeping the latest record and the earliest ``first_seen``."""
    return latest_per_key(
        reviews, ["review_id"], ["last_seen"], first_seen=F.min("first_seen")
    )


def build_edit_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each review's text and rating, with validity intervals.

    A new version starts whenever either differs from the previous sighting, even if it reverts to
    an earlier value.
    """
    return transform_with_hot_key_split(log, ["review_id"], _build_versions)


def _build_versions(log: DataFrame, sliced: bool) -> DataFrame:
    """Build versions, counting sightings as the drop in remaining rows between version starts."""
    partition_cols = ["review_id"]
    order_cols = ["crawled_at"]
    one = lit(1)
    sightings_df = log.select(*SIGHTING_KEYS, *_VERSIONED_COLUMNS).distinct()

    content = struct(*_VERSIONED_COLUMNS)
    previous_sighting = max_before(struct("crawled_at", content.alias("content")))
    windowed_df = with_running_aggregates(
        sightings_df,
        partition_cols,
        order_cols,
        {"before": previous_sighting, "left": sum_after(one)},
        sliced,
    )
    version_starts_df = windowed_df.filter(~col("before.content").eqNullSafe(content))

    version_aggs = {
        "earlier": sum_before(one),
        "next": min_after(struct("crawled_at", "left")),
    }
    return with_running_aggregates(
        version_starts_df, partition_cols, order_cols, version_aggs, sliced
    ).select(
        "review_id",
        (col("earlier") + 1).cast("int").alias("version_no"),
        *_VERSIONED_COLUMNS,
        col("crawled_at").alias("valid_from"),
        col("next.crawled_at").alias("valid_to"),
        (col("left") - coalesce("next.left", lit(-1))).alias("sightings"),
    )
