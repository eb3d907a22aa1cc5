"""A persistent changelog that tracks the current row for each key as inserts and retractions."""

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reeltide.sources.filesystem import list_names
from reeltide.sources.store import Load, LoadLog, UpsertTable

_RANGE_COLUMN = "key_range"
_MAX_RANGES = 256


def open_changelog_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open a table in which a row with ``sign`` -1 retracts the same row with ``sign`` 1."""
    return UpsertTable(spark, path, _consolidate_changes)


class Ledger:
    """Deduplicates loads by ``key``, keeping the row with the highest or lowest ``order``.

    Each load is stored as a changelog: ``sign`` 1 inserts the new current row and -1 retracts the
    row it replaces. Sums over the current rows can then be updated incrementally from the changes.

    The integer keys are partitioned into ranges of ``range_width``, which wrap around to cap the
    partition count for sparse keys. A load reads only the partitions that it affects, and compacts
    only those among them that span more than ``most_parts`` folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        order: str,
        latest: bool,
        range_width: int = 2**24,
        most_parts: int = 32,
    ) -> None:
        self._spark = spark
        self._log = LoadLog(spark, f"{path}/loads")
        self._compactions = LoadLog(spark, f"{path}/compactions")
        self._key = key
        self._order = order
        self._latest = latest
        self._range = expr(f"pmod({key} div {range_width}, {_MAX_RANGES})")
        self._most_parts = most_parts
        self._listings: dict[Load, list[str]] = {}
        self._schema: StructType | None = None

    def record(self, load_id: str, rows: DataFrame) -> None:
        """Append the changes caused by ``rows``. Previously seen rows produce no changes."""
        self._schema = rows.withColumn("sign", lit(1).cast("bigint")).schema
        folders_by_range = self._live_parts()
        range_ids = (
            rows.select(self._range).distinct().collect() if folders_by_range else []
        )
        affected_folders = [
            folders_by_range[f"{_RANGE_COLUMN}={range_id}"] for (range_id,) in range_ids
        ]
        if folders_to_compact := [
            folders for folders in affected_folders if len(folders) > self._most_parts
        ]:
            compacted_df = _consolidate_changes(
                self._read(folders_to_compact)
            ).withColumn(_RANGE_COLUMN, self._range)
            self._compactions.append(
                str(len(self._log.loads())), compacted_df, [_RANGE_COLUMN]
            )
        changes_df = self._changes(
            rows, self._read(affected_folders) if any(affected_folders) else None
        )
        self._log.append(
            load_id, changes_df.withColumn(_RANGE_COLUMN, self._range), [_RANGE_COLUMN]
        )

    def post(
        self, table: UpsertTable, aggregate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply the aggregated changes of each load missing from ``table``. Call after ``record``.

        If a run fails between ``record`` and ``post``, the next run applies the missing loads.
        """
        applied_ids = {load.id for load in table.log.loads()}
        for load in self._log.loads():
            if load.id not in applied_ids:
                table.add_merged(
                    load.id, aggregate(self._read([[load.folder]]).drop(_RANGE_COLUMN))
                )

    def _live_parts(self) -> dict[str, list[str]]:
        """Map each key range to the folders of its latest compaction and subsequent loads."""
        compactions = {int(load.id): load for load in self._compactions.loads()}
        folders_by_range = defaultdict(list)
        for index, load in enumerate(self._log.loads()):
            if compaction := compactions.get(index):
                folders_by_range |= {
                    name: [f"{compaction.folder}/{name}"]
                    for name in self._ranges_of(compaction)
                }
            for name in self._ranges_of(load):
                folders_by_range[name].append(f"{load.folder}/{name}")
        return folders_by_range

    def _ranges_of(self, load: Load) -> list[str]:
        if load not in self._listings:
            self._listings[load] = list_names(self._spark, load.folder)
        if any(name.startswith("part-") for name in self._listings[load]):
            raise ValueError(
                f"{load.folder} isn't laid out by key range; load into a new store"
            )
        return [name for name in self._listings[load] if name.startswith(_RANGE_COLUMN)]

    def _read(self, folder_groups: Iterable[list[str]]) -> DataFrame:
        folders = [folder for group in folder_groups for folder in group]
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _changes(self, rows: DataFrame, stored_df: DataFrame | None) -> DataFrame:
        candidates_df = rows.withColumn("_is_new", lit(True))
        if stored_df is not None:
            inserts_df = stored_df.filter(col("sign") == 1).drop("sign")
            matched_df = inserts_df.join(
                rows.select(self._key).distinct(), self._key, "left_semi"
            )
            candidates_df = candidates_df.unionByName(
                matched_df.withColumn("_is_new", lit(False))
            )

        def select_top_row(condition: Column, sign: int) -> Column:
            agg_func = max_by if self._latest else min_by
            row = struct(*rows.columns, lit(sign).cast("bigint").alias("sign"))
            return agg_func(row, when(condition, col(self._order)))

        is_new = col("_is_new")
        new_row = col("new")
        existing_row = col("held")
        new_order = new_row[self._order]
        existing_order = existing_row[self._order]
        should_replace = (
            new_order > existing_order if self._latest else new_order < existing_order
        )
        return (
            candidates_df.groupBy(self._key)
            .agg(
                select_top_row(is_new, 1).alias("new"),
                select_top_row(~is_new, -1).alias("held"),
            )
            .filter(existing_row.isNull() | should_replace)
            .select(inline(array_compact(array(new_row, existing_row))))
        )


def _consolidate_changes(rows: DataFrame) -> DataFrame:
    net_changes_df = rows.groupBy(*rows.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return net_changes_df.filter(col("sign") != 0)
