"""Select the latest or top N rows per key without shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, struct, when

from reeltide.operators.joins import lookup_join


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order``. Tied rows must be identical.

    Columns named in ``aggregates`` are aggregated over all the key's rows instead. Partial
    aggregation means that each task shuffles only one row per key.
    """
    payload = struct(*rows.drop(*keys, *aggregates).columns)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    latest = rows.groupBy(*keys).agg(
        max_by(payload, struct(*order)).alias("_row"), *agg_exprs
    )
    return latest.select("*", "_row.*").select(*rows.columns)


def latest_group_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return all rows tied for their key's greatest ``order``. Rows with a null key are dropped."""
    sort_key = struct(*order)
    latest = rows.groupBy(*keys).agg(F.max(sort_key).alias("_newest"))
    return (
        lookup_join(rows, latest, keys)
        .filter(sort_key == col("_newest"))
        .select(*rows.columns)
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based row number in ``place``.

    Spark applies a row number limit within each task before the shuffle (for limits up to 1,000),
    so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Apply ``rows.where(condition)`` without predicate pushdown, for expensive derived columns.

    Pushdown inlines the columns' expressions into the filter, so Spark evaluates them several
    times. A generator that yields zero rows or one has the same effect but isn't pushed down.
    """
    filter_generator = explode(when(condition, array(lit(True))))
    return rows.withColumn("_kept", filter_generator).drop("_kept")
