"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005).

Distinguishing unique items from duplicates takes several cells per item, so the sketch grows with
the corpus and is too large to collect or broadcast. It is split into shards of bounded size
instead. An item's hash determines its shard and one cell in each row of that shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import LongType, StructField, StructType

from reeltide.llm.words import mix64

MAX_COUNT = 127

_ITEMS_PER_SHARD = 100_000
_BATCHES_PER_SKETCH = 200


@dataclass(frozen=True)
class CountMin:
    """Dimensions of a sharded count-min sketch over the 64-bit hashes in an ``item`` column."""

    shards: int
    depth: int
    width: int

    @classmethod
    def sized_for(cls, num_items: int, depth: int, cells_per_item: float) -> "CountMin":
        """Size a sketch with ``cells_per_item`` in each row, keeping the error rate constant at any scale."""
        num_shards = num_items // _ITEMS_PER_SHARD + 1
        return cls(num_shards, depth, int(num_items / num_shards * cells_per_item) + 1)

    def partition_sketches(self, items_df: DataFrame) -> DataFrame:
        """Build partial sketches per partition without a shuffle. Each row holds one shard's nonzero cells."""

        def build_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while item_arrays := [
                batch["item"].to_numpy()
                for batch in islice(batches, _BATCHES_PER_SKETCH)
            ]:
                yield self._sparse_sketch(np.concatenate(item_arrays))

        schema = "shard bigint, cells array<int>, counts array<tinyint>"
        return items_df.select("item").mapInArrow(build_sketches, schema)

    def with_estimates(
        self, queries_df: DataFrame, sketches_df: DataFrame
    ) -> DataFrame:
        """Merge the partial sketches by shard and add a count ``estimate`` for each queried item.

        The estimate is at least the smaller of the item's true count and ``MAX_COUNT``.
        """

        def merge_and_estimate(queries: pa.Table, sketches: pa.Table) -> pa.Table:
            cells, counts = (
                pc.list_flatten(sketches[c]).to_numpy() for c in ("cells", "counts")
            )
            merged = np.bincount(cells, counts, self.depth * self.width)
            estimates = (
                merged[self._cells(queries["item"].to_numpy())]
                .min(axis=0)
                .astype(np.int64)
            )
            return queries.drop_columns("shard").append_column(
                "estimate", pa.array(estimates)
            )

        sharded_df = queries_df.withColumn("shard", pmod("item", lit(self.shards)))
        cogrouped = sharded_df.groupBy("shard").cogroup(sketches_df.groupBy("shard"))
        schema = StructType([*queries_df.schema, StructField("estimate", LongType())])
        return cogrouped.applyInArrow(merge_and_estimate, schema)

    def _cells(self, items: np.ndarray) -> np.ndarray:
        row_indices = np.arange(self.depth, dtype=np.uint64)[:, None]
        width = np.uint64(self.width)
        return (
            row_indices * width + mix64(items.view(np.uint64) + row_indices) % width
        ).astype(np.int64)

    def _sparse_sketch(self, items: np.ndarray) -> pa.RecordBatch:
        shard_size = self.depth * self.width
        global_indices = items % self.shards * shard_size + self._cells(items)
        global_indices, counts = np.unique(global_indices, return_counts=True)
        shards, shard_starts = np.unique(
            global_indices // shard_size, return_index=True
        )
        offsets = np.append(shard_starts, len(global_indices)).astype(np.int32)
        cells = global_indices % shard_size
        counts = np.minimum(counts, MAX_COUNT)
        return pa.record_batch(
            {
                "shard": shards,
                "cells": pa.ListArray.from_arrays(offsets, cells.astype(np.int32)),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int8)),
            }
        )
