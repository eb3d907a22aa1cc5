"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltide.operators.sizing import ROWS_PER_TASK_SETTING
from reeltide.plain_sql import plain_sql
from reeltide.schemas import SCRAPED_FIELDS, TABLES, to_ddl
from reeltide.sources.tables import table_path

# Disable broadcast joins and treat keys with three or more rows as skewed.
FORCE_SPLIT_CONF = {
    ROWS_PER_TASK_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLES["review_batches"]["reviews"]: pa.list_(
        pa.struct(dict.fromkeys(SCRAPED_FIELDS, pa.string()))
    ),
}


def create_df(
    spark: SparkSession, ddl_or_table: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame using a DDL string or the schema of the named standard table."""
    schema = StructType.fromDDL(
        to_ddl(TABLES[ddl_or_table]) if ddl_or_table in TABLES else ddl_or_table
    )
    return spark.createDataFrame(_to_arrow_table(to_arrow_schema(schema), rows), schema)


def evaluate(
    spark: SparkSession, column: Column, inputs: Iterable, data_type: str = "string"
) -> list:
    """Evaluate a column expression for each input, supplied as column ``x``."""
    rows = (
        create_df(spark, f"n int, x {data_type}", enumerate(inputs))
        .select("n", column)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def create_standard_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return _to_arrow_table(
        pa.schema(
            {c: _ARROW_TYPES[data_type] for c, data_type in TABLES[name].items()}
        ),
        rows,
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all standard tables to a data directory as Parquet. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            create_standard_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_plain_sql(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL query in DuckDB against a data directory, with optional table overrides."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in {*TABLES, *overrides}:
            if table not in overrides:
                overrides[table] = pq.read_table(table_path(data_dir, table))
            connection.register(table, overrides[table])
        return pa.table(connection.sql(plain_sql(name)))


def as_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in pairs
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_schemas(df: DataFrame) -> list[str]:
    """Return the schema of each shuffle in the physical plan."""
    return [node.schema().catalogString() for node in _iter_shuffles(df)]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _iter_shuffles(df)
    )


def _iter_shuffles(df: DataFrame) -> Iterator:
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            yield node
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))


def _to_arrow_table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _sort_key(row: tuple) -> tuple:
    def round_if_float(value: object) -> object:
        return round(value, 5) if isinstance(value, float) else value

    return tuple((value is not None, round_if_float(value)) for value in row)


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
