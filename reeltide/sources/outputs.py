"""Write job results, overwriting the output of previous runs."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from reeltide.sources.filesystem import qualify_path, list_names
from reeltide.sources.scratch import materialize

# Matches Spark's output files: part files, markers, staging folders and their checksums.
_SPARK_FILE_RE = re.compile(r"\.?(part-|_SUCCESS|_temporary|spark-staging)")


class WriteResult(NamedTuple):
    """The result of a table write: the reloaded DataFrame and its row count."""

    rows: DataFrame
    size: int


def write_table(df: DataFrame, path: str) -> WriteResult:
    """Write the DataFrame to a Parquet folder."""
    writer, observation = _make_counting_writer(df, path)
    writer.parquet(path)
    return WriteResult(
        df.sparkSession.read.schema(df.schema).parquet(path), observation.get["rows"]
    )


def write_and_reload(df: DataFrame, path: str | None) -> DataFrame:
    """Write the DataFrame to ``path``, or to scratch space if none is given, and read it back."""
    return write_table(df, path).rows if path else materialize(df)


def write_csv(df: DataFrame, path: str) -> int:
    """Write the DataFrame as UTF-8 CSV files, each with a header, and return the row count."""
    writer, observation = _make_counting_writer(df, path)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path,
        header=True,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]


def require_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Stop a job whose output would replace one of its inputs."""
    output_prefix = f"{qualify_path(spark, output_path)}/"
    for path in input_paths:
        if f"{qualify_path(spark, path)}/".startswith(output_prefix):
            raise ValueError(f"the output {output_path} would replace the input {path}")


def _make_counting_writer(
    df: DataFrame, path: str
) -> tuple[DataFrameWriter, Observation]:
    """Create a row-counting writer, failing if overwrite mode would delete non-Spark files."""
    names = list_names(df.sparkSession, path)
    non_spark_files = [name for name in names if not _SPARK_FILE_RE.match(name)]
    if non_spark_files:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {non_spark_files[0]}"
        )
    observation = Observation()
    return (
        df.observe(observation, count("*").alias("rows")).write.mode("overwrite"),
        observation,
    )
