"""Helpers that pack input rows into a struct to avoid name collisions with an operator's columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64
from pyspark.sql.types import StructType

from reeltide.operators.thinning import split_by_bloom_filter

ROW_KEY = ["id_hash", "text_hash"]

_SLICE_BYTES = 2**21


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack all columns into a single struct column named ``row``."""
    return df.select(struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``results``, replacing any columns with the same name."""
    result_names = {name.lower() for name in results}
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    # In a single select, a reference in a result expression could resolve to an unpacked column.
    results_struct = struct(*[column.alias(name) for name, column in results.items()])
    combined_df = packed_df.select("row", results_struct.alias("found"))
    return combined_df.select(
        *[combined_df["row"][name].alias(name) for name in input_cols], "found.*"
    )


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column behind a generator so that it is evaluated exactly once per row.

    Otherwise, predicate pushdown would inline the whole expression into downstream filters,
    including array lambdas, where it would be re-evaluated for every element.
    """
    return df.select(inline(array(struct("*", value.alias(name)))))


def row_text(field: str = "text") -> Column:
    """Return a field of the packed row as a string, replacing null with an empty string."""
    return coalesce(col("row")[field].cast("string"), lit(""))


def pack_with_row_key(docs_df: DataFrame) -> DataFrame:
    """Pack documents and add ``ROW_KEY``, the key for joining findings back to their rows.

    The key is never null and is deterministic across passes and retries. It distinguishes identical
    texts with different ids, as well as different texts with the same id.
    """
    id_hash = xxhash64("row.doc_id")
    text_hash = xxhash64(row_text())
    return pack_rows(docs_df).select(
        "row", id_hash.alias("id_hash"), text_hash.alias("text_hash")
    )


def join_findings(keyed_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left-join keyed rows to materialized findings. Rows ruled out by a Bloom filter skip the shuffle."""
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, findings_df, ROW_KEY)
    return candidates_df.join(findings_df, ROW_KEY, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split packed batches at row boundaries, yielding each slice and its texts (nulls become empty).

    Processing a slice uses many times its size in memory, so slices are limited by bytes, not rows.
    """
    for batch in filter(len, batches):
        texts = (
            pc.struct_field(batch["row"], "text").cast(pa.large_string()).fill_null("")
        )
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch[start:stop], texts[start:stop]


def with_text_results(
    docs_df: DataFrame,
    result_ddl: str,
    compute_fn: Callable[[pa.Array], Sequence[pa.Array]],
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute_fn`` to the texts without a shuffle, adding the columns in ``result_ddl``."""
    packed_df = pack_rows(docs_df)
    result_schema = StructType.fromDDL(result_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, slice_bytes):
            yield pa.record_batch(
                [batch["row"], *compute_fn(texts)], names=["row", *result_schema.names]
            )

    results_df = packed_df.mapInArrow(
        process_batches, StructType([*packed_df.schema, *result_schema])
    )
    return unpack_rows(results_df, **{name: col(name) for name in result_schema.names})
