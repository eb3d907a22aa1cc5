"""Upsert delivered files into the release catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from reeltide.operators.picking import latest_group_per_key
from reeltide.reviews.typed import filter_titled
from reeltide.schemas import CATALOG_FIELDS

# Sort key that orders deliveries from oldest to newest.
_DELIVERY_ORDER = ("delivered_at", "file_id")


def get_latest_deliveries(records: DataFrame) -> DataFrame:
    """Return each title's rows from the latest file that lists it. Untitled rows are dropped."""
    return latest_group_per_key(records, ["movie_title"], _DELIVERY_ORDER)


def upsert_deliveries(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert records, replacing all rows of each delivered title with those from its latest file.

    Rows keep their source file's ``file_id`` and ``delivered_at``, or null if they have no source
    file. Applying a file that is older than the stored rows, or reapplying a file, is a no-op.
    """
    incoming = records.select(
        *CATALOG_FIELDS, *_DELIVERY_ORDER, lit(False).alias("_stored")
    )
    existing = catalog.withColumn("_stored", lit(True))
    combined = existing.unionByName(filter_titled(incoming), allowMissingColumns=True)
    aligned = combined.select(*incoming.columns)
    latest = latest_group_per_key(
        aligned, ["movie_title"], [*_DELIVERY_ORDER, "_stored"]
    )
    return latest.unionByName(aligned.filter(col("movie_title").isNull())).drop(
        "_stored"
    )


def classify_title_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each title in the updated catalog with its ``change``: added, replaced or kept."""
    old_file_id = (
        col("file_id") if "file_id" in before.columns else lit(None).cast("bigint")
    )
    source_file = struct(F.max(old_file_id).alias("file_id"))
    old = filter_titled(before).groupBy("movie_title").agg(source_file.alias("old"))
    change = (
        when(col("old").isNull(), "added")
        .when(col("old.file_id").eqNullSafe(col("file_id")), "kept")
        .otherwise("replaced")
    )
    new = (
        filter_titled(after)
        .groupBy("movie_title")
        .agg(F.max("file_id").alias("file_id"))
    )
    return new.join(old, "movie_title", "left").select(
        "movie_title", change.alias("change")
    )
