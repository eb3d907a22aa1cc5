"""Parse delivered catalog files and review exports into typed records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reeltide.functions.numbers import parse_count
from reeltide.operators.sizing import spread
from reeltide.schemas import SCRAPED_FIELDS, TABLES
from reeltide.sources.deliveries import (
    CsvSettings,
    detect_and_decode,
    decode_utf8,
    parse_records,
)

# Maps the Korean header names in catalog files to column names.
CATALOG_HEADER_MAP = {
    "영화명": "movie_title",
    "개봉일": "release_date",
    "장르": "genre",
    "배급사": "distributor",
    "스크린수": "screens",
    "관객수": "audience_3weeks",
}


def parse_catalog_records(
    files_df: DataFrame,
    header_map: Mapping[str, str] = CATALOG_HEADER_MAP,
    csv: CsvSettings = CsvSettings(),
) -> DataFrame:
    """Parse files in any supported encoding into catalog columns, including invalid records."""
    records_df = parse_records(
        detect_and_decode(files_df, csv), header_map, ["movie_title"], csv
    )
    numeric_columns = {
        name: parse_count(col(name), dtype)
        for name, dtype in TABLES["film_catalog"].items()
        if dtype != "string" and name in records_df.columns
    }
    return records_df.withColumns(numeric_columns)


def parse_review_records(
    files_df: DataFrame, csv: CsvSettings = CsvSettings()
) -> DataFrame:
    """Parse review exports into the four scraped columns, including invalid records."""
    header_map = {name: name for name in SCRAPED_FIELDS}
    files_df = spread(files_df)
    decoded_df = (
        decode_utf8(files_df)
        if csv.encodings is None
        else detect_and_decode(files_df, csv)
    )
    return parse_records(decoded_df, header_map, SCRAPED_FIELDS, csv)


def filter_accepted(records_df: DataFrame) -> DataFrame:
    """Return the valid records."""
    return records_df.filter(col("reason").isNull()).drop("reason", "record")


def filter_rejected(records_df: DataFrame) -> DataFrame:
    """Return the rejected records and files. Rejected files have a null ``record_no``."""
    rejected_df = records_df.filter(col("reason").isNotNull())
    return rejected_df.select("file_id", "file_name", "record_no", "reason", "record")
