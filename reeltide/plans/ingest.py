"""Jobs that ingest and audit delivered files and validate the review log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from reeltide.plans.result import JobResult, count_by, finish_job
from reeltide.reviews.validation import find_invalid_rows, explode_defects
from reeltide.sources.audit import audit_files
from reeltide.sources.deliveries import CsvSettings
from reeltide.sources.ingest import (
    filter_accepted,
    parse_catalog_records,
    filter_rejected,
    parse_review_records,
)
from reeltide.sources.inputs import read_catalog, read_deliveries
from reeltide.sources.outputs import require_no_path_overlap, write_table
from reeltide.sources.scratch import materialize
from reeltide.sources.tables import read_with_schema


def ingest_catalogs(
    spark: SparkSession, *, files: str, output: str, csv: CsvSettings = CsvSettings()
) -> JobResult:
    """Load catalog CSV files with mixed encodings and headers.

    Writes ``accepted``, ``rejected`` and ``files``, which records each file's detected encoding.
    """
    records_df = materialize(
        parse_catalog_records(read_deliveries(spark, files, "catalog_files"), csv=csv)
    )
    file_stats_df = records_df.groupBy("file_id", "file_name", "encoding").agg(
        count_if(col("reason").isNull()).alias("accepted")
    )
    write_table(file_stats_df, f"{output}/files")
    return _store_records("ingest-catalogs", records_df, output)


def ingest_reviews(
    spark: SparkSession, *, files: str, output: str, csv: CsvSettings = CsvSettings()
) -> JobResult:
    """Load review exports (UTF-8 by default). Writes ``accepted`` and ``rejected``."""
    records_df = materialize(
        parse_review_records(read_deliveries(spark, files, "review_files"), csv)
    )
    return _store_records("ingest-reviews", records_df, output)


def audit_deliveries(
    spark: SparkSession,
    *,
    catalog_files: str,
    review_files: str,
    output: str,
    csv: CsvSettings = CsvSettings(),
) -> JobResult:
    """Write an audit table of each delivered file's encoding, parse results and duplicates."""
    require_no_path_overlap(spark, output, catalog_files, review_files)
    catalog_files_df = read_deliveries(spark, catalog_files, "catalog_files")
    review_files_df = read_deliveries(spark, review_files, "review_files")
    audit_df = write_table(
        audit_files(catalog_files_df, review_files_df, csv), output
    ).rows
    return finish_job("audit-deliveries", audit_df, files=count_by(audit_df, "outcome"))


def validate(
    spark: SparkSession,
    *,
    reviews: str,
    catalog: str,
    quarantine: str,
    csv: CsvSettings = CsvSettings(),
) -> JobResult:
    """Validate the review log and copy invalid rows, with their defects, to a quarantine table."""
    require_no_path_overlap(spark, quarantine, reviews, catalog)
    catalog_df = read_catalog(spark, catalog, csv)
    invalid_df = find_invalid_rows(
        read_with_schema(spark, reviews, "raw_reviews"), catalog_df
    )
    defects_df = explode_defects(write_table(invalid_df, quarantine).rows)
    return finish_job("validate", defects_df, defects=count_by(defects_df, "defect"))


def quarantine_rejects(records_df: DataFrame, quarantine: str) -> tuple[DataFrame, int]:
    """Quarantine rejected records and return the accepted records and the rejected count."""
    records_df = materialize(records_df)
    return (
        filter_accepted(records_df),
        write_table(filter_rejected(records_df), quarantine).size,
    )


def _store_records(job_name: str, records_df: DataFrame, output: str) -> JobResult:
    rejected_df = write_table(filter_rejected(records_df), f"{output}/rejected").rows
    accepted_table = write_table(
        filter_accepted(records_df).drop("file_name", "encoding"), f"{output}/accepted"
    )
    return finish_job(
        job_name,
        accepted_table.rows,
        accepted=accepted_table.size,
        rejected=count_by(rejected_df, "reason"),
    )
