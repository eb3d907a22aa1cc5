"""Audit delivered CSV files for encoding, record counts and duplicate content."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    nullif,
    replace,
    sha2,
    size,
    unhex,
    upper,
    when,
)

from reeltide.markers import MISSING_VALUES, NO_RATING
from reeltide.operators.joins import lookup_join
from reeltide.schemas import SCRAPED_FIELDS
from reeltide.sources.deliveries import (
    CsvSettings,
    tokenize_records,
    detect_and_decode,
    null_if_missing,
)
from reeltide.sources.ingest import CATALOG_HEADER_MAP
from reeltide.sources.scratch import materialize

# Distinguishes plain EUC-KR from its CP949 extension, and also treats "undecided", "being counted"
# and the rating placeholder as missing values.
AUDIT_CSV_SETTINGS = CsvSettings(
    ("EUC-KR", "CP949"), (*MISSING_VALUES, "미정", "집계중", NO_RATING)
)


def audit_files(
    catalog_files_df: DataFrame, review_files_df: DataFrame, csv: CsvSettings
) -> DataFrame:
    """Report the encoding, outcome, and record and missing-field counts per ``source`` and file.

    ``copy_of`` is the lowest file id with the same source and content, or null for that file itself.
    """
    review_header_map = {name: name for name in SCRAPED_FIELDS}
    catalog_stats_df = _compute_file_stats(
        "catalog", catalog_files_df, CATALOG_HEADER_MAP, ["movie_title"], csv
    )
    review_stats_df = _compute_file_stats(
        "review", review_files_df, review_header_map, SCRAPED_FIELDS, csv
    )
    stats_df = materialize(catalog_stats_df.unionByName(review_stats_df))
    first_ids_df = stats_df.groupBy("source", "digest").agg(
        F.min("file_id").alias("first_id")
    )
    return lookup_join(stats_df, first_ids_df, ["source", "digest"]).select(
        *stats_df.drop("digest").columns, nullif("first_id", "file_id").alias("copy_of")
    )


def _compute_file_stats(
    source: str,
    files_df: DataFrame,
    header_map: Mapping[str, str],
    required: Sequence[str],
    csv: CsvSettings,
) -> DataFrame:
    hashed_df = files_df.select(
        "file_id", unhex(sha2("content", 256)).alias("digest"), "content"
    )
    records_df = tokenize_records(
        detect_and_decode(hashed_df, csv), header_map, required
    )
    reason = col("reason")
    encoding = upper(replace("encoding", lit("-sig"))).alias("encoding")
    outcome = (
        when(reason.isin("undecodable", "empty"), reason)
        .when(reason == "missing_column", "bad_header")
        .otherwise("readable")
    )
    missing_count = size(
        F.filter("fields", lambda field: null_if_missing(field, csv).isNull())
    )
    group_keys = (
        lit(source).alias("source"),
        "file_id",
        "digest",
        encoding,
        outcome.alias("outcome"),
    )
    return records_df.groupBy(*group_keys).agg(
        count_if(reason.isNull()).alias("accepted"),
        count_if(reason == "field_count").alias("rejected"),
        F.sum(when(reason.isNull(), missing_count).otherwise(0)).alias(
            "missing_fields"
        ),
    )
