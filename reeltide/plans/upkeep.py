"""Jobs that incrementally update stored tables. ``loads`` maps load IDs to DataFrames."""

from collections.abc import Iterable, Mapping
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reeltide.films.deliveries import upsert_deliveries, classify_title_changes
from reeltide.language.edits import (
    apply_edits,
    diff_lexicons,
    filter_reviews_with_tokens,
    rescore,
)
from reeltide.language.lexicon import Lexicon
from reeltide.language.scoring import score_and_label
from reeltide.operators.picking import latest_per_key
from reeltide.plans.ingest import quarantine_rejects
from reeltide.plans.result import JobResult, count_by, finish_job
from reeltide.plans.stores import (
    BatchStore,
    FeatureStore,
    PageStore,
    ReviewStore,
    UnkeyedReviewStore,
)
from reeltide.reviews.typed import SIGHTING_KEYS
from reeltide.sources.deliveries import CsvSettings, fingerprint_files
from reeltide.sources.filesystem import qualify_path
from reeltide.sources.ingest import parse_catalog_records
from reeltide.sources.inputs import read_catalog, read_deliveries
from reeltide.sources.outputs import write_table
from reeltide.sources.store import LoadLog, UpsertTable
from reeltide.sources.tables import conform_to_schema, read_with_schema

Loads = Mapping[str, DataFrame]
Store = PageStore | ReviewStore | BatchStore | UnkeyedReviewStore | FeatureStore


def read_loads(spark: SparkSession, paths: Iterable[str]) -> Loads:
    """Read one load per Parquet path. A load is reapplied only if its files have changed."""

    def compute_load_id(path: str) -> str:
        return uuid5(
            NAMESPACE_URL,
            f"{qualify_path(spark, path)}#{fingerprint_files(spark, path)}",
        ).hex

    return {compute_load_id(path): spark.read.parquet(path) for path in paths}


def upsert_pages(spark: SparkSession, *, loads: Loads, store: str) -> JobResult:
    """Upsert page snapshot loads into the store of current pages."""
    return _run_load_job(
        "upsert-pages", PageStore(spark, store), loads, "page_snapshots"
    )


def upsert_reviews(spark: SparkSession, *, loads: Loads, store: str) -> JobResult:
    """Upsert review log loads into the store of current reviews."""
    return _run_load_job(
        "upsert-reviews", ReviewStore(spark, store), loads, "raw_reviews"
    )


def replace_batches(spark: SparkSession, *, loads: Loads, store: str) -> JobResult:
    """Replace stored reviews per film and write links that always failed to ``failed_links``."""
    batch_store = BatchStore(spark, store)
    _apply_loads(batch_store, loads, "review_batches")
    failed_links_table = write_table(
        batch_store.failed_links(), f"{store}/failed_links"
    )
    return finish_job(
        "replace-batches",
        batch_store.read(),
        loads=len(loads),
        failed_links=failed_links_table.size,
    )


def merge_crawls(spark: SparkSession, *, loads: Loads, store: str) -> JobResult:
    """Merge crawl batches, whose reviews have no ID, into one persistent review table."""
    return _run_load_job(
        "merge-crawls", UnkeyedReviewStore(spark, store), loads, "review_batches"
    )


def refresh_features(
    spark: SparkSession,
    *,
    loads: Loads,
    lexicon: str,
    catalog: str,
    store: str,
    csv: CsvSettings = CsvSettings(),
) -> JobResult:
    """Incrementally update the stored feature table from review log loads."""
    base_lexicon = Lexicon.read(spark, lexicon)
    feature_store = FeatureStore(
        spark, store, base_lexicon, read_catalog(spark, catalog, csv)
    )
    return _run_load_job("refresh-features", feature_store, loads, "raw_reviews")


def merge_catalog(
    spark: SparkSession,
    *,
    catalog: str,
    files: str,
    store: str,
    csv: CsvSettings = CsvSettings(),
) -> JobResult:
    """Upsert delivered files into the stored catalog, which is initialised from ``catalog``.

    Every run adds a version under ``versions``; it becomes current only once fully written.
    """
    version_log = LoadLog(spark, f"{store}/versions")
    current_version = version_log.loads()[-1:]
    before_df = (
        version_log.read(current_version)
        if current_version
        else read_catalog(spark, catalog, csv)
    )
    deliveries_df = parse_catalog_records(
        read_deliveries(spark, files, "catalog_files"), csv=csv
    )
    accepted_df, rejected_count = quarantine_rejects(deliveries_df, f"{store}/rejected")
    version_log.append(uuid4().hex, upsert_deliveries(before_df, accepted_df))
    after_df = version_log.read(version_log.loads()[-1:])
    change_counts = count_by(classify_title_changes(before_df, after_df), "change")
    return finish_job(
        "merge-catalog", after_df, titles=change_counts, rejected=rejected_count
    )


def relabel(
    spark: SparkSession, *, reviews: str, lexicon: str, edits: str, store: str
) -> JobResult:
    """Apply lexicon edits, update the stored labels and return the sightings whose label changed.

    Sightings missing from ``labelled`` are first inserted with labels from the unedited lexicon.
    Only texts containing a changed token are then rescored, and only changed scores are written.
    Run N writes the edited lexicon to ``lexicon-N`` and the score changes to ``changes-N``.
    """
    base_lexicon_df = read_with_schema(spark, lexicon, "sentiment_lexicon")
    edited_lexicon_df = apply_edits(
        base_lexicon_df, read_with_schema(spark, edits, "lexicon_edits")
    )
    label_table = open_label_table(spark, store)
    new_sightings_df = read_with_schema(spark, reviews, "raw_reviews")
    loads = label_table.log.loads()
    if loads:
        new_sightings_df = new_sightings_df.join(
            label_table.read_unmerged(), list(SIGHTING_KEYS), "left_anti"
        )
    initial_labels_df = score_and_label(new_sightings_df, Lexicon(base_lexicon_df))
    label_table.upsert(
        f"new-{uuid4().hex}", initial_labels_df.withColumn("revision", lit(0))
    )

    last_revision = max(
        (int(load.id) for load in loads if load.id.isdigit()), default=0
    )
    revision = last_revision + 1
    stored_df = label_table.read()
    edited_lexicon_df = write_table(
        edited_lexicon_df, f"{store}/lexicon-{revision}"
    ).rows
    active_lexicon_dfs = (
        [base_lexicon_df, spark.read.parquet(f"{store}/lexicon-{last_revision}")]
        if last_revision
        else [base_lexicon_df]
    )
    affected_df = filter_reviews_with_tokens(
        stored_df, Lexicon(diff_lexicons(edited_lexicon_df, *active_lexicon_dfs))
    )
    changes_table = write_table(
        rescore(affected_df, Lexicon(edited_lexicon_df)), f"{store}/changes-{revision}"
    )
    revised_df = changes_table.rows.withColumn("revision", lit(revision))
    label_table.add_merged(str(revision), revised_df.select(*stored_df.columns))
    relabelled_df = changes_table.rows.filter(col("sentiment") != col("old_sentiment"))
    counts = {"rescored": changes_table.size, "relabelled": relabelled_df.count()}
    return finish_job("relabel", relabelled_df, revision=revision, **counts)


def open_label_table(spark: SparkSession, store: str) -> UpsertTable:
    """Open the table of labelled sightings that ``relabel`` maintains."""
    return UpsertTable(
        spark,
        f"{store}/labelled",
        lambda df: latest_per_key(df, SIGHTING_KEYS, ["revision"]),
    )


def _run_load_job(job_name: str, store: Store, loads: Loads, table: str) -> JobResult:
    _apply_loads(store, loads, table)
    return finish_job(job_name, store.read(), loads=len(loads))


def _apply_loads(store: Store, loads: Loads, table: str) -> None:
    for load_id, df in loads.items():
        store.load(load_id, conform_to_schema(df, table, f"load {load_id}"))
