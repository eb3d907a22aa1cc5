"""Incrementally loaded Parquet tables with atomic commits.

A load is written to a new folder and then committed by an empty marker file that names it. Readers
rely only on the markers, so a partially written load stays invisible and can safely be retried.
Nothing is overwritten or deleted. Concurrent writers to one table are not supported.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltide.sources.filesystem import count_names, create_marker, list_names


class Load(NamedTuple):
    """A committed load: its writer-assigned id and its data folder."""

    id: str
    folder: str


class LoadLog:
    """An append-only table in which every load id is stored exactly once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._markers: list[str] = []
        self._schema: StructType | None = None

    def loads(self) -> list[Load]:
        """Return the committed loads, oldest first."""
        marker_dir = f"{self._path}/applied"
        if count_names(self._spark, marker_dir) != len(self._markers):
            self._markers = list_names(self._spark, marker_dir)
        marker_parts = (marker.split("_", 2) for marker in self._markers)
        return [
            Load(unquote(load_id), f"{self._path}/{folder}")
            for _, folder, load_id in marker_parts
        ]

    def append(
        self, load_id: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append the DataFrame as one load, unless ``load_id`` is already committed."""
        committed_ids = [load.id for load in self.loads()]
        if load_id in committed_ids:
            return
        folder = uuid4().hex
        df.write.partitionBy(list(partition_by)).parquet(f"{self._path}/{folder}")
        marker = f"{len(committed_ids):010d}_{folder}_{quote(load_id, safe='')}"
        create_marker(self._spark, f"{self._path}/applied/{marker}")
        self._markers.append(marker)
        self._schema = df.schema

    def read(self, loads: Sequence[Load] | None = None) -> DataFrame:
        """Read the given loads, or all committed loads by default."""
        loads = self.loads() if loads is None else loads
        if not loads:
            raise FileNotFoundError(f"nothing has been loaded into {self._path} yet")
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*[load.folder for load in loads])


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with load size, not table size.

    ``merge`` reduces its input to one row per key, and must give the same result however the rows
    are grouped or ordered. An upsert stores the merged load; a read merges the latest snapshot with
    subsequent loads. Every ``snapshot_every`` loads, that result becomes the next snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 32,
    ) -> None:
        self.log = LoadLog(spark, f"{path}/loads")
        self._snapshots = LoadLog(spark, f"{path}/snapshots")
        self._merge = merge
        self._snapshot_every = snapshot_every

    def upsert(self, load_id: str, df: DataFrame) -> None:
        """Merge the DataFrame into the table. Idempotent for a given ``load_id``."""
        self.add_merged(load_id, self._merge(df))

    def add_merged(self, load_id: str, df: DataFrame) -> None:
        """Like ``upsert``, for rows that ``merge`` would leave unchanged."""
        self.log.append(load_id, df)
        if len(self._live_parts()) > self._snapshot_every:
            self.snapshot()

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        active_loads = self._live_parts()
        df = self.log.read(active_loads)
        return df if len(active_loads) == 1 else self._merge(df)

    def read_unmerged(self) -> DataFrame:
        """Read the latest snapshot and later loads unmerged, for callers that only need keys."""
        return self.log.read(self._live_parts())

    def snapshot(self) -> None:
        """Write a snapshot of the current state, so that reads can skip earlier loads."""
        loads_covered = len(self.log.loads())
        self._snapshots.append(str(loads_covered), self.read())

    def superseded(self) -> list[str]:
        """List the folders superseded by the latest snapshot, for a retention job to delete."""
        superseded_loads = {*self._snapshots.loads(), *self.log.loads()} - {
            *self._live_parts()
        }
        return sorted(load.folder for load in superseded_loads)

    def _live_parts(self) -> list[Load]:
        latest_snapshot = self._snapshots.loads()[-1:]
        loads_covered = int(latest_snapshot[0].id) if latest_snapshot else 0
        return latest_snapshot + self.log.loads()[loads_covered:]
