"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

A document's *rate* is its sampling rate in the mix. Among all rates that respect the copy limit and
give every source its target size, the method picks those closest to 1 in relative entropy. They
have the form ``min(limit, exp(dual * x))``, where ``x`` is the document's size relative to its
source's mean and each source has one dual variable. The duals are solved with Newton's method: in
each iteration, Spark aggregates the gradient and curvature of the convex dual over a size
histogram. The rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from reeltide.llm.frames import pack_rows, row_text, unpack_rows
from reeltide.llm.words import split_words
from reeltide.operators.sizing import spread
from reeltide.sources.scratch import materialize

MAX_SOURCES = 100_000

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100
_ROWS_PER_STRIPE = 2_000
_SOURCE_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "mean_size": pa.float64(),
        "stripes": pa.int64(),
        "dual": pa.float64(),
    }
)


@dataclass
class _SourceConstraint:
    """A source's size constraint and its dual variable, bracketed by ``low`` and ``high``."""

    name: str | None
    rows: int
    size: int
    target: float
    dual: float = 0.0
    low: float = -math.inf
    high: float = math.inf

    def improve(self, sampled_size: float, curvature: float) -> bool:
        """Take a Newton step, or return False if ``sampled_size`` already meets the target.

        The step uses the log of the size, which is nearly linear in the dual. Falls back to
        bisection if the step leaves the bracket, which can happen where the copy limit caps rates.
        """
        if (
            math.isinf(self.dual)
            or abs(sampled_size - self.target) <= _TOLERANCE * self.target
        ):
            return False
        if sampled_size < self.target:
            self.low = self.dual
        else:
            self.high = self.dual
        if curvature > 0:
            self.dual += math.log(self.target / sampled_size) * sampled_size / curvature
        if not self.low < self.dual < self.high:
            self.dual = (self.low + self.high) / 2
        return True


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add ``size``, the word count of the full text (0 for null or empty text)."""
    return unpack_rows(
        pack_rows(spread(docs)), size=F.size(split_words(row_text())).cast("bigint")
    )


def collect_source_names(docs: DataFrame) -> list[str | None]:
    """Return distinct sources sorted by code point, null last. Raise if over ``MAX_SOURCES``."""
    sources_df = docs.select(col("source").cast("string")).distinct()
    return sorted(
        (name for (name,) in _collect_source_rows(sources_df)),
        key=lambda name: (name is None, name),
    )


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_copies: int
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over ``max_copies * sizes``."""
    targets = np.zeros(len(sizes))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = targets > max_copies * sizes
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = max_copies * sizes[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1.0,
    max_copies: int = 3,
    length_tilt: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` to sample for rows with ``doc_id``, ``source`` and ``size``.

    The mix is ``share`` times the size of the corpus. Also adds ``source_size``, the source's
    ``target`` and the sampling ``rate``; ``copies`` is the floor or ceiling of that rate. Long
    documents absorb most of the upsampling or downsampling. ``length_tilt`` is the power applied to
    the size in the exponent; at 0, all documents in a source have the same rate.

    Null is treated as a regular source, and sources without a weight are not sampled. Rows with
    null or zero size get no copies. Ties on size are broken by a hash of ``doc_id`` and ``seed``,
    so results are deterministic. Duplicate rows and null ids are counted individually. Other
    columns pass through unless they collide with an output column. Empty input gives empty output.
    """
    if share < 0 or max_copies < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "share and weights must not be negative, and max_copies must be positive"
        )
    packed_df = pack_rows(docs).select(
        "row",
        col("row.source").cast("string").alias("source"),
        greatest(col("row.size").cast("bigint"), lit(0)).alias("size"),
    )
    histogram = materialize(packed_df.groupBy("source", "size").count())
    constraints = _build_constraints(histogram, weights, share, max_copies)

    feature = F.pow(col("size") / col("mean_size"), length_tilt)
    capped_rate = least(exp(col("dual") * feature), lit(float(max_copies)))
    rate = when(col("size") > 0, capped_rate).otherwise(0.0)
    sampled_size = rate * col("count") * col("size")
    curvature = when(
        (rate > 0) & (rate < max_copies), sampled_size * feature
    ).otherwise(0.0)
    for _ in range(_MAX_ITERATIONS):
        totals_df = (
            _join_source_params(histogram, constraints)
            .groupBy("source")
            .agg(F.sum(sampled_size), F.sum(curvature))
        )
        if not sum(
            constraints[name].improve(*stats) for name, *stats in totals_df.collect()
        ):
            break
    else:
        raise ArithmeticError("the mixing rates did not converge")

    rounded_df = _with_copy_counts(
        _join_source_params(packed_df, constraints).withColumn("rate", rate), seed
    )
    return unpack_rows(
        rounded_df, **{c: col(c) for c in ("source_size", "target", "rate", "copies")}
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    copy_index = explode(sequence(lit(1), col("copies")))
    return mixed_df.filter(col("copies") > 0).withColumn("copy", copy_index)


def _collect_source_rows(sources_df: DataFrame) -> list:
    rows = sources_df.orderBy("source").take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return rows


def _build_constraints(
    histogram: DataFrame,
    weights: Mapping[str | None, float],
    share: float,
    max_copies: int,
) -> dict[str | None, _SourceConstraint]:
    totals = _collect_source_rows(
        histogram.groupBy("source").agg(F.sum("count"), expr("sum(count * size)"))
    )
    sizes = np.array([size for *_, size in totals], float)
    source_weights = np.array([weights.get(name, 0) for name, *_ in totals], float)
    targets = compute_capped_targets(
        sizes, source_weights, share * sizes.sum(), max_copies
    ).tolist()
    constraints = [
        _SourceConstraint(*total, target)
        for total, target in zip(totals, targets, strict=True)
    ]
    for constraint in constraints:
        if constraint.target <= 0:
            constraint.dual = -math.inf
        elif constraint.target >= max_copies * constraint.size * (1 - _TOLERANCE):
            constraint.dual = math.inf
        else:
            constraint.dual = math.log(constraint.target / constraint.size) / 2
            constraint.low, constraint.high = (
                (0.0, math.inf) if constraint.dual > 0 else (-math.inf, 0.0)
            )
    return {constraint.name: constraint for constraint in constraints}


def _join_source_params(
    df: DataFrame, constraints: Mapping[str | None, _SourceConstraint]
) -> DataFrame:
    records = [
        (
            c.name,
            c.size,
            c.target,
            max(c.size, 1) / c.rows,
            c.rows // _ROWS_PER_STRIPE + 1,
            c.dual,
        )
        for c in constraints.values()
    ]
    table = pa.Table.from_pylist(
        [dict(zip(_SOURCE_SCHEMA.names, r)) for r in records], _SOURCE_SCHEMA
    )
    params_df = broadcast(df.sparkSession.createDataFrame(table))
    return df.join(params_df, col("source").eqNullSafe(col("name")))


def _with_copy_counts(rates_df: DataFrame, seed: int) -> DataFrame:
    """Round rates to ``copies`` by error diffusion within each stripe (hash bucket) of a source.

    Documents are processed longest first, and rounding error carries over to the shorter ones.
    """

    def diffuse_rounding_error(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_stripe, residual = None, 0.0
        for batch in batches:
            copies = []
            columns = (batch[name].to_pylist() for name in ("stripe", "size", "rate"))
            for stripe, size, rate in zip(*columns, strict=True):
                if stripe != current_stripe:
                    current_stripe, residual = stripe, 0.0
                rounded_rate = round(rate + residual / max(size, 1))
                copies.append(min(max(rounded_rate, math.floor(rate)), math.ceil(rate)))
                residual += (rate - copies[-1]) * size
            yield batch.append_column("copies", pa.array(copies, pa.int64()))

    doc_hash = xxhash64(lit(seed), "row.doc_id", "size")
    stripe = xxhash64("source", pmod(doc_hash, "stripes")).alias("stripe")
    striped_df = rates_df.select(
        "row", stripe, "size", "source_size", "target", _round_for_determinism("rate")
    )
    sorted_df = striped_df.repartition("stripe").sortWithinPartitions(
        "stripe", desc("size"), doc_hash
    )
    schema = StructType([*sorted_df.schema, StructField("copies", LongType())])
    return sorted_df.mapInArrow(diffuse_rounding_error, schema)


def _round_for_determinism(col_name: str) -> Column:
    """Round to single precision, since the low-order digits depend on Spark's summation order."""
    return col(col_name).cast("float").cast("double").alias(col_name)
