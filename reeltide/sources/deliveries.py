"""Decode and parse delivered CSV files stored as binary rows, flagging invalid files and records.

Spark's CSV reader applies one encoding and one header to a whole folder and can't report which
file or record failed to parse. Deliveries differ file by file, so each is validated separately.
"""

import codecs
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    get,
    is_valid_utf8,
    lit,
    map_from_arrays,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from reeltide.markers import MISSING_VALUES
from reeltide.operators.sizing import spread

BYTE_ORDER_MARK = codecs.BOM_UTF8.decode()

# A field may start with a quoted section, which runs to the end of the file if unclosed. Outside
# it, only a comma, LF or CRLF ends the field. No pattern backtracks, regardless of file size.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


class CsvSettings(NamedTuple):
    """CSV read options: fallback encodings to try after UTF-8, and values to treat as null.

    Without ``encodings``, catalog files fall back to CP949 and review files must be UTF-8. An empty
    field is always treated as null.
    """

    encodings: Sequence[str] | None = None
    missing_values: Sequence[str] = MISSING_VALUES


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, with its path hash as ``file_id`` and mtime as ``delivered_at``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        "content",
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at a path without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*files_df.select(count("*"), digest).first())


def decode_utf8(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``encoding`` and ``text``, both null unless it is valid UTF-8."""
    text = col("content").cast("string")
    is_valid = is_valid_utf8(text)
    text_without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    decoded_columns = {
        "encoding": when(is_valid, "utf-8"),
        "text": when(is_valid, text_without_bom),
    }
    return files_df.withColumns(decoded_columns).drop("content")


def detect_and_decode(
    files_df: DataFrame, csv: CsvSettings = CsvSettings()
) -> DataFrame:
    """Like ``decode_utf8``, but detect the encoding: BOM first, then UTF-8, then the fallbacks.

    Uses a Python UDF because Spark's ``decode`` supports no Korean encoding and has no try variant.
    """
    fallback_encodings = ["cp949"] if csv.encodings is None else list(csv.encodings)
    for encoding in fallback_encodings:
        codecs.lookup(encoding)

    @arrow_udf("encoding string, text string")
    def decode(contents: pa.Array) -> pa.Array:
        result_type = pa.struct({"encoding": pa.string(), "text": pa.string()})
        return pa.array(
            [_decode(content, fallback_encodings) for content in contents.to_pylist()],
            result_type,
        )

    # Marked non-deterministic so the optimizer doesn't duplicate the UDF call in downstream filters.
    decoded_df = files_df.withColumn("_decoded", decode.asNondeterministic()("content"))
    return decoded_df.select("*", "_decoded.*").drop("content", "_decoded")


def parse_records(
    files_df: DataFrame,
    header_map: Mapping[str, str],
    required: Sequence[str],
    csv: CsvSettings = CsvSettings(),
) -> DataFrame:
    """Like ``tokenize_records``, but extract valid records' mapped fields into string columns."""
    fields = when(col("reason").isNull(), col("fields"))
    value_columns = [
        null_if_missing(get(fields, col("places")[index]), csv).alias(name)
        for index, name in enumerate(dict.fromkeys(header_map.values()))
    ]
    records_df = tokenize_records(files_df, header_map, required)
    return records_df.select(
        *records_df.drop("fields", "places").columns, *value_columns
    )


def tokenize_records(
    files_df: DataFrame, header_map: Mapping[str, str], required: Sequence[str]
) -> DataFrame:
    """Split decoded files into rows of ``record_no``, ``fields`` and column indexes (``places``).

    ``header_map`` maps header names to column names, and a file must have the ``required`` columns.
    ``reason`` is null for a valid record. A record whose field count differs from the header's has
    ``field_count`` and keeps its raw ``record``. A file that yields no records has a single row,
    with the reason ``undecodable``, ``empty``, ``missing_column`` or ``no_records``.

    Only finding record boundaries needs a whole file in one task. When a single file could dominate
    the input, its records are repartitioned across cores before being split into fields.
    """
    passthrough_columns = files_df.drop("text").columns
    column_names = list(dict.fromkeys(header_map.values()))
    rename_map = map_from_arrays(lit(list(header_map)), lit(list(header_map.values())))
    first_record = _split_fields(get("records", 0))
    header = transform(
        first_record, lambda header_name: try_element_at(rename_map, header_name)
    )
    file_reason = (
        when(col("records").isNull(), "undecodable")
        .when(size("records") == 0, "empty")
        .when(size(array_except(lit(list(required)), "header")) > 0, "missing_column")
        .when(size("records") == 1, "no_records")
    )
    file_metadata = {
        "reason": file_reason,
        "width": size("header"),
        "places": array(
            *[array_position("header", name).cast("int") - 1 for name in column_names]
        ),
    }
    is_valid = col("reason").isNull()
    data_records = when(is_valid, F.slice("records", 2, size("records")))
    record_reason = when(size("fields") != col("width"), "field_count")
    return (
        files_df.withColumn("records", _split_records(col("text")))
        .withColumn("header", header)
        .withColumns(file_metadata)
        .select(
            *passthrough_columns,
            *file_metadata,
            posexplode_outer(data_records).alias("number", "record"),
        )
        .transform(spread)
        .withColumn("fields", _split_fields(col("record")))
        .withColumn("reason", coalesce("reason", record_reason))
        .select(
            *passthrough_columns,
            (col("number") + 1).alias("record_no"),
            "reason",
            when(~is_valid, col("record")).alias("record"),
            "fields",
            "places",
        )
    )


def parse_header(text: Column) -> Column:
    """Return the fields of a decoded file's first record."""
    return _split_fields(get(_split_records(text), 0))


def null_if_missing(field: Column, csv: CsvSettings) -> Column:
    """Replace an empty field or a missing-value token such as ``NA`` with null."""
    return when(~field.isin("", *csv.missing_values), field)


def _split_records(text: Column) -> Column:
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_pattern = rf'\A"({_QUOTED_TEXT_PATTERN})"?'
        unescaped = replace(
            regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"')
        )
        suffix = regexp_replace(field, quoted_pattern, "")
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    comma_prefixed = concat(lit(","), record)
    return transform(
        regexp_extract_all(comma_prefixed, lit(f",({_FIELD_PATTERN})"), 1), unquote
    )


def _decode(
    content: bytes, fallback_encodings: list[str]
) -> tuple[str | None, str | None]:
    if content.startswith(codecs.BOM_UTF8):
        candidates = ["utf-8-sig"]
    elif content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        candidates = ["utf-16"]
    else:
        candidates = ["utf-8", *fallback_encodings]
    for encoding in candidates:
        try:
            return encoding, content.decode(encoding)
        except UnicodeDecodeError:
            continue
    return None, None
