"""Running aggregates over ordered groups of any size.

A window function sorts each group in a single task. Groups too large for that are range-partitioned
into slices: the window is evaluated per slice, and the results are then combined with the totals
of the group's preceding or following slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from reeltide.operators.joins import transform_with_hot_key_split, lookup_join
from reeltide.operators.sizing import fits_one_task
from reeltide.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows before or after the current row in its group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Build the window expression. A descending sort aggregates following rows in one pass."""
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, asc)


def sum_after(value: Column) -> RunningAggregate:
    """Sum ``value`` over the following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, desc)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum preceding value. Acts as ``lag`` on a struct starting with the sort keys."""
    return RunningAggregate(value, F.max, greatest, asc)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum following value. Acts as ``lead`` on a struct starting with the sort keys."""
    return RunningAggregate(value, F.min, least, desc)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    sliced: bool | None = None,
) -> DataFrame:
    """Add a column per measure. Keys must not be null, and ``order`` must be unique in a group.

    If ``sliced`` is None, a large input is materialized and its rows are counted per group. Only
    the groups too large for one task are then sliced.
    """
    if sliced is None:
        return transform_with_hot_key_split(
            df if fits_one_task(df) else materialize(df),
            keys,
            lambda subset, is_hot: with_running_aggregates(
                subset, keys, order, measures, is_hot
            ),
        )
    columns, carries = df.columns, dict.fromkeys(measures, lit(None))
    if sliced:
        df, keys = _sliced_with_carry(df, keys, order, measures), [*keys, "_slice"]
        carries = {name: col("_carry")[name] for name in measures}
    running_exprs = [
        measure.combine(measure.over(measure.value, keys, order), carries[name]).alias(
            name
        )
        for name, measure in measures.items()
    ]
    return df.select(*columns, *running_exprs)


def with_mean_rank(
    df: DataFrame, keys: Sequence[str], value: str, into: str
) -> DataFrame:
    """Add each row's rank in its group by a non-null value; tied rows share their mean rank."""
    ties = df.groupBy(*keys, value).agg(count("*").alias("_ties"))
    ranked = with_running_aggregates(
        ties, keys, [value], {"_below": sum_before(col("_ties"))}
    )
    rank = col("_below") + (col("_ties") + 1) / 2
    return lookup_join(
        df, ranked.select(*keys, value, rank.alias(into)), [*keys, value]
    )


def _sliced_with_carry(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are nondeterministic, so materialize the slices before reading them twice.
    partitioned = df.repartitionByRange(*keys, *order)
    slices = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    totals = slices.groupBy(*keys, "_slice").agg(
        *[
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    carry_exprs = [
        measure.over(col(name), keys, ["_slice"]).alias(name)
        for name, measure in measures.items()
    ]
    carries = totals.select(*keys, "_slice", struct(*carry_exprs).alias("_carry"))
    return slices.join(carries, [*keys, "_slice"])


def _null_safe_add(first: Column, second: Column) -> Column:
    return zeroifnull(first) + zeroifnull(second)
