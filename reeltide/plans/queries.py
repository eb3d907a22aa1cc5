"""Wrappers that run the jobs on a data directory's standard tables, writing to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from reeltide.crawl.collection import COLLECTED_COLUMNS
from reeltide.plans import crawling, end_to_end, ingest, stages, upkeep
from reeltide.reviews.typed import SIGHTING_KEYS
from reeltide.schemas import CATALOG_FIELDS, SCRAPED_FIELDS
from reeltide.sources.audit import AUDIT_CSV_SETTINGS
from reeltide.sources.replay import split_table_into_loads
from reeltide.sources.scratch import create_scratch_folder
from reeltide.sources.tables import table_path


def collect_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract reviews from page snapshots for the Korean films listed in the catalog files."""
    return stages.collect(
        spark,
        catalog_files=table_path(data_dir, "catalog_files"),
        snapshots=table_path(data_dir, "page_snapshots"),
        output=create_scratch_folder(spark),
    ).rows.select(*COLLECTED_COLUMNS)


def label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every row of the review log as positive, negative or neutral."""
    return stages.label(
        spark,
        reviews=table_path(data_dir, "raw_reviews"),
        lexicon=table_path(data_dir, "sentiment_lexicon"),
        output=create_scratch_folder(spark),
    ).rows


def release_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating and net sentiment per film: pre-release, at one and two weeks, and overall."""
    return stages.summarise(
        spark,
        reviews=table_path(data_dir, "labelled_reviews"),
        catalog=table_path(data_dir, "film_catalog"),
        output=create_scratch_folder(spark),
    ).rows


def csv_exports_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table directly from delivered review and catalog files."""
    return end_to_end.exports_to_features(
        spark,
        review_files=table_path(data_dir, "review_files"),
        catalog_files=table_path(data_dir, "catalog_files"),
        lexicon=table_path(data_dir, "sentiment_lexicon"),
        output=create_scratch_folder(spark),
    ).rows


def pages_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from page snapshots with the collect, label and summarise stages."""
    return end_to_end.pages_to_features(
        spark,
        catalog_files=table_path(data_dir, "catalog_files"),
        snapshots=table_path(data_dir, "page_snapshots"),
        lexicon=table_path(data_dir, "sentiment_lexicon"),
        catalog=table_path(data_dir, "film_catalog"),
        output=create_scratch_folder(spark),
    ).rows


def ingest_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records in the catalog files, regardless of encoding or column order."""
    files_path = table_path(data_dir, "catalog_files")
    result = ingest.ingest_catalogs(
        spark, files=files_path, output=create_scratch_folder(spark)
    )
    return result.rows.select("file_id", *CATALOG_FIELDS)


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records in the review exports, with their text unchanged."""
    files_path = table_path(data_dir, "review_files")
    result = ingest.ingest_reviews(
        spark, files=files_path, output=create_scratch_folder(spark)
    )
    return result.rows.select("file_id", *SCRAPED_FIELDS)


def export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled reviews to CSV and read them back."""
    reviews_path = table_path(data_dir, "labelled_reviews")
    return stages.export(
        spark, table=reviews_path, output=create_scratch_folder(spark)
    ).rows


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the review log and return one row per sighting and defect."""
    return ingest.validate(
        spark,
        reviews=table_path(data_dir, "raw_reviews"),
        catalog=table_path(data_dir, "film_catalog"),
        quarantine=create_scratch_folder(spark),
    ).rows


def upsert_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots and return the current page for each URL, with its size in bytes."""
    loads = split_table_into_loads(spark, data_dir, "page_snapshots")
    pages_df = upkeep.upsert_pages(
        spark, loads=loads, store=create_scratch_folder(spark)
    ).rows
    html_bytes = octet_length("html").cast("bigint").alias("html_bytes")
    return pages_df.select(
        "url", "snapshot_id", "search_query", "fetched_at", html_bytes
    )


def upsert_recrawled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full review log and return the latest record for each review."""
    loads = split_table_into_loads(spark, data_dir, "raw_reviews")
    return upkeep.upsert_reviews(
        spark, loads=loads, store=create_scratch_folder(spark)
    ).rows


def replace_film_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews from each film page's latest successful crawl."""
    loads = split_table_into_loads(spark, data_dir, "review_batches")
    result = upkeep.replace_batches(
        spark, loads=loads, store=create_scratch_folder(spark)
    )
    return result.rows.select("link", "position", "batch_id", *SCRAPED_FIELDS)


def refresh_release_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the feature table from each review's latest sighting."""
    return upkeep.refresh_features(
        spark,
        loads=split_table_into_loads(spark, data_dir, "raw_reviews"),
        lexicon=table_path(data_dir, "sentiment_lexicon"),
        catalog=table_path(data_dir, "film_catalog"),
        store=create_scratch_folder(spark),
    ).rows


def merge_catalog_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release catalog after upserting all delivered files."""
    return upkeep.merge_catalog(
        spark,
        catalog=table_path(data_dir, "film_catalog"),
        files=table_path(data_dir, "catalog_files"),
        store=create_scratch_folder(spark),
    ).rows.select(*CATALOG_FIELDS, "file_id")


def relabel_after_lexicon_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending lexicon edits and return the sightings whose label changed."""
    return upkeep.relabel(
        spark,
        reviews=table_path(data_dir, "raw_reviews"),
        lexicon=table_path(data_dir, "sentiment_lexicon"),
        edits=table_path(data_dir, "lexicon_edits"),
        store=create_scratch_folder(spark),
    ).rows.select(
        *SIGHTING_KEYS,
        "movie_title",
        "old_compound",
        col("compound").alias("new_compound"),
        "old_sentiment",
        col("sentiment").alias("new_sentiment"),
    )


def merge_unkeyed_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews across all crawl batches, keeping the best known timestamp for each."""
    loads = split_table_into_loads(spark, data_dir, "review_batches")
    return upkeep.merge_crawls(
        spark, loads=loads, store=create_scratch_folder(spark)
    ).rows


def plan_next_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film pages to fetch next, across all hosts, with the reason for each."""
    return crawling.plan_crawl(
        spark,
        catalog=table_path(data_dir, "film_catalog"),
        snapshots=table_path(data_dir, "page_snapshots"),
        output=create_scratch_folder(spark),
    ).rows


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered CSV file's encoding, parse results and whether it is a duplicate."""
    return ingest.audit_deliveries(
        spark,
        catalog_files=table_path(data_dir, "catalog_files"),
        review_files=table_path(data_dir, "review_files"),
        output=create_scratch_folder(spark),
        csv=AUDIT_CSV_SETTINGS,
    ).rows
