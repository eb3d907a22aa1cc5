"""Readers for the standard input tables, stored in one data directory as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reeltide.schemas import TABLES, require_schema


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def table_paths(data_dir: str) -> list[str]:
    """Return the paths of all standard tables in a data directory."""
    return [table_path(data_dir, table_name) for table_name in TABLES]


def conform_to_schema(df: DataFrame, table_name: str, source: str) -> DataFrame:
    """Validate ``df`` against a standard table's schema and select only that table's columns."""
    schema = TABLES[table_name]
    return require_schema(df, schema, source).select(*schema)


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data and validate it against a standard table's schema."""
    return conform_to_schema(spark.read.parquet(path), table_name, path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from a data directory and validate its schema."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)
