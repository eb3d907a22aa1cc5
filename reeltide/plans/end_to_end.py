"""End-to-end pipelines that build the feature table from delivered files."""

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.films.deliveries import get_latest_deliveries
from reeltide.films.features import sort_by_title, release_features
from reeltide.language.lexicon import Lexicon
from reeltide.language.morphemes import expand_lexicon_with_inflections
from reeltide.language.scoring import label
from reeltide.markers import EXPORT_CRAWL_TIME, KOREA, SITE_ORIGIN
from reeltide.plans.ingest import quarantine_rejects
from reeltide.plans.result import JobResult, finish_job
from reeltide.plans.stages import gather_reviews
from reeltide.reviews.typed import parse_review_fields
from reeltide.schemas import CATALOG_FIELDS, SCRAPED_FIELDS
from reeltide.sources.deliveries import CsvSettings, fingerprint_files
from reeltide.sources.filesystem import (
    qualify_path,
    list_names,
    read_text_file,
    write_text_atomic,
)
from reeltide.sources.ingest import parse_catalog_records, parse_review_records
from reeltide.sources.inputs import read_catalog, read_deliveries
from reeltide.sources.outputs import write_csv, write_table
from reeltide.sources.scratch import materialize
from reeltide.sources.tables import read_with_schema


def exports_to_features(
    spark: SparkSession,
    *,
    review_files: str,
    catalog_files: str,
    lexicon: str,
    output: str,
    crawl_time: str = EXPORT_CRAWL_TIME,
    by_stem: bool = False,
    csv: CsvSettings = CsvSettings(),
) -> JobResult:
    """Label review exports and build features using each title's latest catalog delivery.

    Writes ``labelled`` and ``features`` as CSV, plus ``rejected_reviews`` and ``rejected_titles``.
    """
    review_records_df = parse_review_records(
        read_deliveries(spark, review_files, "review_files"), csv
    )
    catalog_records_df = parse_catalog_records(
        read_deliveries(spark, catalog_files, "catalog_files"), csv=csv
    )
    base_lexicon = Lexicon.read(spark, lexicon)

    reviews_df, rejected_review_count = quarantine_rejects(
        review_records_df, f"{output}/rejected_reviews"
    )
    titles_df, rejected_title_count = quarantine_rejects(
        catalog_records_df, f"{output}/rejected_titles"
    )
    scoring_lexicon = (
        expand_lexicon_with_inflections(base_lexicon, reviews_df)
        if by_stem
        else base_lexicon
    )
    labelled_df = materialize(
        label(reviews_df.select(*SCRAPED_FIELDS), scoring_lexicon)
    )
    catalog_df = get_latest_deliveries(titles_df).select(*CATALOG_FIELDS)
    features_df = materialize(
        release_features(parse_review_fields(labelled_df, crawl_time), catalog_df)
    )
    return finish_job(
        "exports-to-features",
        features_df,
        labelled=write_csv(labelled_df, f"{output}/labelled"),
        features=write_csv(sort_by_title(features_df), f"{output}/features"),
        rejected_reviews=rejected_review_count,
        rejected_titles=rejected_title_count,
    )


def pages_to_features(
    spark: SparkSession,
    *,
    catalog_files: str,
    snapshots: str,
    lexicon: str,
    catalog: str,
    output: str,
    country: str = KOREA,
    origin: str = SITE_ORIGIN,
    by_stem: bool = False,
    csv: CsvSettings = CsvSettings(),
) -> JobResult:
    """Collect, label and summarise into the tables ``collected``, ``labelled`` and ``features``.

    A rerun with the same arguments resumes after the last completed stage. If a stage's input
    files have changed, that stage and all downstream stages are recomputed.
    """
    files_df = read_deliveries(spark, catalog_files, "catalog_files")
    snapshots_df = read_with_schema(spark, snapshots, "page_snapshots")
    base_lexicon = Lexicon.read(spark, lexicon)
    catalog_df = read_catalog(spark, catalog, csv)
    input_paths = [
        qualify_path(spark, path)
        for path in (catalog_files, snapshots, lexicon, catalog)
    ]
    run = _PipelineRun(spark, output, [*input_paths, country, origin, by_stem, csv])

    def collect_stage() -> JobResult:
        reviews_df, report = gather_reviews(
            files_df, snapshots_df, output, country, origin, csv
        )
        skipped_count = sum(report["skipped_pages"].values())
        return JobResult(
            reviews_df, {"read": snapshots_df.count(), "skipped": skipped_count}
        )

    def label_stage() -> JobResult:
        input_count = run.report["collected"]["written"]
        scoring_lexicon = (
            expand_lexicon_with_inflections(base_lexicon, collected_df)
            if by_stem
            else base_lexicon
        )
        return JobResult(
            label(collected_df, scoring_lexicon), {"read": input_count, "skipped": 0}
        )

    def summarise_stage() -> JobResult:
        features_df = release_features(
            parse_review_fields(labelled_df, col("crawled_at")), catalog_df
        )
        return JobResult(
            features_df, {"read": run.report["labelled"]["written"], "skipped": 0}
        )

    collected_df = run.stage("collected", collect_stage, [catalog_files, snapshots])
    labelled_df = run.stage("labelled", label_stage, [lexicon])
    features_df = run.stage("features", summarise_stage, [catalog])
    return finish_job("pages-to-features", features_df, **run.report)


class _PipelineRun:
    """A resumable run. Each stage commits by writing a manifest after its table is complete.

    Manifests in ``receipts`` record the input file fingerprints and the upstream table version.
    """

    def __init__(self, spark: SparkSession, folder: str, arguments: list) -> None:
        self._spark = spark
        self._folder = folder
        self._arguments = json.dumps(arguments)
        self._previous_version: str | None = None
        self.report: dict[str, dict] = {}

    def stage(
        self, name: str, stage_fn: Callable[[], JobResult], paths: Sequence[str]
    ) -> DataFrame:
        """Return the stage's table, reusing it if its inputs match or else running ``stage_fn``."""
        table_path = f"{self._folder}/{name}"
        manifest_dir = f"{self._folder}/receipts/{name}"
        input_versions = [
            self._previous_version,
            *(fingerprint_files(self._spark, path) for path in paths),
        ]
        manifest_files = [
            filename
            for filename in list_names(self._spark, manifest_dir)
            if filename.endswith(".json")
        ]
        manifest = (
            json.loads(
                read_text_file(self._spark, f"{manifest_dir}/{manifest_files[-1]}")
            )
            if manifest_files
            else {}
        )
        if manifest and manifest["arguments"] != self._arguments:
            raise ValueError(
                f"{self._folder} holds a run on other inputs; use a new folder"
            )

        if reused := manifest.get("inputs") == input_versions:
            stored_df = self._spark.read.parquet(table_path)
        else:
            # Invalidate the old manifest before overwriting its table.
            manifest = {"arguments": self._arguments}
            write_text_atomic(
                self._spark,
                f"{manifest_dir}/{len(manifest_files):06d}.json",
                json.dumps(manifest),
            )
            output_df, counts = stage_fn()
            stored_df, counts["written"] = write_table(output_df, table_path)
            manifest |= {
                "inputs": input_versions,
                "counts": counts,
                "version": uuid4().hex,
            }
            write_text_atomic(
                self._spark,
                f"{manifest_dir}/{len(manifest_files) + 1:06d}.json",
                json.dumps(manifest),
            )
        self._previous_version = manifest["version"]
        self.report[name] = {**manifest["counts"], "reused": reused}
        return stored_df
