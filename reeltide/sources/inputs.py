"""Read job inputs from paths that contain either a Parquet table or CSV files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, lit, posexplode

from reeltide.functions.columns import named
from reeltide.schemas import TABLES, Schema, SchemaError, require_columns
from reeltide.sources.deliveries import (
    CsvSettings,
    detect_and_decode,
    parse_header,
    null_if_missing,
    read_files,
    parse_records,
)
from reeltide.sources.filesystem import find_first_data_file
from reeltide.sources.ingest import (
    CATALOG_HEADER_MAP,
    filter_accepted,
    parse_catalog_records,
    filter_rejected,
)
from reeltide.sources.scratch import materialize
from reeltide.sources.tables import read_with_schema

_LOG = logging.getLogger(__name__)
_REVIEW_TYPES = {**TABLES["raw_reviews"], **TABLES["labelled_reviews"]}
_MAX_HEADER_COLUMNS = 1_000


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Schema,
    csv: CsvSettings = CsvSettings(),
) -> DataFrame:
    """Read CSV files that share one header, such as those written by ``write_csv``.

    Columns in ``column_types`` are cast and all others remain strings; no types are inferred. A
    mismatched header or malformed record fails the job. UTF-8 files may be of any size. When
    ``csv.encodings`` is set, each file is decoded as a whole and must be under 2 GB.
    """
    if csv.encodings is None:
        raw_df = spark.read.csv(
            path,
            header=True,
            multiLine=True,
            escape='"',
            enforceSchema=False,
            mode="FAILFAST",
        )
    else:
        raw_df = _parse_decoded_csv(
            detect_and_decode(read_files(spark, path), csv), path, csv
        )
    typed_columns = [
        null_if_missing(named(name), csv)
        .cast(column_types.get(name, "string"))
        .alias(name)
        for name in raw_df.columns
    ]
    return raw_df.select(*typed_columns)


def read_table_or_csv(
    spark: SparkSession,
    path: str,
    column_types: Schema,
    csv: CsvSettings = CsvSettings(),
) -> DataFrame:
    """Read a Parquet table as is, or CSV files with the given column types."""
    if _is_parquet_table(spark, path):
        return spark.read.parquet(path)
    return read_csv(spark, path, column_types, csv)


def read_reviews(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    csv: CsvSettings = CsvSettings(),
) -> DataFrame:
    """Read reviews from Parquet or CSV, checking for ``required`` columns and keeping any others."""
    return require_columns(
        read_table_or_csv(spark, path, _REVIEW_TYPES, csv), required, path
    )


def read_catalog(
    spark: SparkSession, path: str, csv: CsvSettings = CsvSettings()
) -> DataFrame:
    """Read a release catalog from Parquet or CSV in any supported encoding, keeping all columns.

    Input columns may use the Korean header names of delivered files or the standard column names.
    """
    catalog_df, rejected_df = read_catalog_and_rejects(spark, path, csv)
    if rejected_df is not None and (rejected_count := rejected_df.count()):
        _LOG.warning(
            "%s: skipped %d records or files; ingest-catalogs lists them",
            path,
            rejected_count,
        )
    return catalog_df


def read_catalog_and_rejects(
    spark: SparkSession, path: str, csv: CsvSettings
) -> tuple[DataFrame, DataFrame | None]:
    """Like ``read_catalog``, but also return the rejected records and files (None for Parquet)."""
    if _is_parquet_table(spark, path):
        catalog_df = spark.read.parquet(path).withColumnsRenamed(CATALOG_HEADER_MAP)
        rejected_df = None
    else:
        files_df = read_files(spark, path)
        title_headers = [
            header
            for header, name in CATALOG_HEADER_MAP.items()
            if name == "movie_title"
        ]
        header_names = _collect_header_names(
            detect_and_decode(files_df, csv),
            path,
            one_of=["movie_title", *title_headers],
        )
        header_map = {
            header: CATALOG_HEADER_MAP.get(header, header) for header in header_names
        }
        records_df = materialize(parse_catalog_records(files_df, header_map, csv))
        catalog_df = filter_accepted(records_df).select(
            *map(named, dict.fromkeys(header_map.values()))
        )
        rejected_df = filter_rejected(records_df)
    return (
        require_columns(catalog_df, ["movie_title", "release_date"], path),
        rejected_df,
    )


def read_deliveries(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read delivered files from a folder or a Parquet table with the schema of ``table_name``."""
    return (
        read_with_schema(spark, path, table_name)
        if _is_parquet_table(spark, path)
        else read_files(spark, path)
    )


def _is_parquet_table(spark: SparkSession, path: str) -> bool:
    return path.endswith(".parquet") or (
        find_first_data_file(spark, path) or ""
    ).endswith(".parquet")


def _parse_decoded_csv(decoded_df: DataFrame, path: str, csv: CsvSettings) -> DataFrame:
    header_names = _collect_header_names(decoded_df, path)
    records_df = materialize(
        parse_records(
            decoded_df, {name: name for name in header_names}, header_names, csv
        )
    )
    if (
        rejected_row := filter_rejected(records_df)
        .filter(col("reason") != "no_records")
        .first()
    ):
        raise SchemaError(
            f"{rejected_row.file_name} in {path} can't be read: {rejected_row.reason}"
        )
    return filter_accepted(records_df).select(*map(named, header_names))


def _collect_header_names(
    decoded_df: DataFrame, path: str, one_of: Sequence[str] = ()
) -> list[str]:
    """Collect distinct header names in order, from all files or those with a name in ``one_of``."""
    headers_df = decoded_df.select(parse_header(col("text")).alias("header"))
    header_rows = (
        (
            headers_df.filter(arrays_overlap("header", lit(list(one_of))))
            if one_of
            else headers_df
        )
        .select(posexplode("header").alias("place", "heading"))
        .groupBy("heading")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "heading")
        .take(_MAX_HEADER_COLUMNS + 1)
    )
    if not header_rows:
        expected = f"the column {' or '.join(one_of)}" if one_of else "a header"
        raise SchemaError(f"{path} has no readable file with {expected}")
    if len(header_rows) > _MAX_HEADER_COLUMNS:
        raise SchemaError(
            f"{path} has more than {_MAX_HEADER_COLUMNS} different column names"
        )
    return [row["heading"] for row in header_rows if row["heading"]]
