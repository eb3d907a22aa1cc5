"""Find a column's frequent values (heavy hitters) in one pass, without shuffling the long tail."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reeltide.sources.scratch import materialize

# Chunks are sized so that values occurring at most this many times in a chunk are pruned.
_PRUNE_COUNT_THRESHOLD = 20


def find_frequent_values(df: DataFrame, support: float, error: float) -> DataFrame:
    """Return all values that occur at least ``support`` * N times among N non-null values.

    ``df`` must have a single string column. Each task counts its rows in chunks and emits only
    counts above ``error`` times the chunk size, so at most 1 / ``error`` values per chunk. As a
    result, ``occurrences`` underestimates the true count by at most ``error`` * N, and no value
    occurring fewer than (``support`` - ``error``) * N times is returned.
    """
    (value_col,) = df.columns

    def count_chunk_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, _PRUNE_COUNT_THRESHOLD / error):
            counts = chunk.value_counts()
            frequent = counts.filter(
                pc.greater(counts.field("counts"), error * len(chunk))
            )
            size_row = pa.array([(None, len(chunk))], counts.type)
            yield pa.RecordBatch.from_struct_array(
                pa.concat_arrays([frequent, size_row])
            )

    # Chunk sizes are emitted under a null key, so N is computed in the same pass.
    sums = (
        df.mapInArrow(count_chunk_values, "values string, counts bigint")
        .groupBy("values")
        .sum()
    )
    counts_df = materialize(sums.toDF(value_col, "occurrences"))
    total = (
        counts_df.filter(col(value_col).isNull()).select(F.sum("occurrences")).scalar()
    )
    return counts_df.dropna().filter(col("occurrences") >= (support - error) * total)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: float
) -> Iterator[pa.ChunkedArray]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch.column(0).drop_null())
        num_rows += len(buffer[-1])
        if num_rows >= chunk_size:
            yield pa.chunked_array(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.chunked_array(buffer)
