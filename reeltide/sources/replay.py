"""Backfill an incremental or streaming job by replaying an existing table as a series of loads."""

from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reeltide.schemas import TABLES, to_ddl
from reeltide.sources.scratch import create_scratch_folder
from reeltide.sources.tables import read_with_schema, table_path

BACKFILL_LOADS = 3


class Backlog(NamedTuple):
    """A folder of pending Parquet files and the number of files per load."""

    folder: str
    files: list[str]
    files_per_load: int


def prepare_backlog(
    spark: SparkSession, data_dir: str, table_name: str, num_loads: int = BACKFILL_LOADS
) -> Backlog:
    """List a standard table's files, first copying it into more if fewer than ``num_loads``."""
    folder = table_path(data_dir, table_name)
    df = read_with_schema(spark, folder, table_name)
    files = df.inputFiles()
    if len(files) < num_loads:
        folder = f"{create_scratch_folder(spark)}/{table_name}"
        df.write.option("maxRecordsPerFile", ceil(df.count() / num_loads)).parquet(
            folder
        )
        files = spark.read.schema(df.schema).parquet(folder).inputFiles()
    return Backlog(
        folder, sorted(map(unquote, files)), max(1, round(len(files) / num_loads))
    )


def split_table_into_loads(
    spark: SparkSession, data_dir: str, table_name: str, num_loads: int = BACKFILL_LOADS
) -> dict[str, DataFrame]:
    """Split a standard table into consecutive loads in storage order, keyed by load id."""
    folder, files, files_per_load = prepare_backlog(
        spark, data_dir, table_name, num_loads
    )
    reader = spark.read.schema(to_ddl(TABLES[table_name])).option("basePath", folder)
    return {
        f"backfill-{offset}": reader.parquet(*files[offset : offset + files_per_load])
        for offset in range(0, len(files), files_per_load)
    }
