"""Scratch space for intermediate tables, on storage that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reeltide.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new empty folder under ``spark.checkpoint.dir``, removed when the application ends."""
    return _create_temp_folder(spark, _CLEANUP_STACK.get()).path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in the block when it exits. Intended for long-running jobs."""
    with ExitStack() as clean_up:
        clean_up.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(clean_up))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return _stored(rows, create_scratch_folder(rows.sparkSession))


class RollingCheckpoint:
    """A checkpoint for iterative state that keeps only the latest version in scratch space.

    That version has the same lifetime as a scratch folder created at the same time as this object.
    """

    def __init__(self) -> None:
        self._clean_up = _CLEANUP_STACK.get()
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but delete the previous checkpoint, invalidating its DataFrame."""
        folder = _create_temp_folder(rows.sparkSession, self._clean_up)
        checkpoint_df = _stored(rows, folder.path)
        if self._folder:
            self._folder.discard()
        self._folder = folder
        return checkpoint_df


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _create_temp_folder(
    spark: SparkSession, clean_up: ExitStack | None
) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    if clean_up:
        clean_up.callback(folder.discard)
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
    )
