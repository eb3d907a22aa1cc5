"""The three pipeline stages as standalone jobs. Each writes CSV files that the next can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.crawl import collection
from reeltide.crawl.snapshots import FetchIndex
from reeltide.films.catalog import get_distinct_titles
from reeltide.films.features import sort_by_title, release_features
from reeltide.language import scoring
from reeltide.language.lexicon import Lexicon
from reeltide.language.morphemes import expand_lexicon_with_inflections
from reeltide.markers import EXPORT_CRAWL_TIME, KOREA, SITE_ORIGIN
from reeltide.plans.ingest import quarantine_rejects
from reeltide.plans.result import JobResult, count_by, finish_job
from reeltide.reviews.typed import parse_review_fields
from reeltide.sources import inputs
from reeltide.sources.deliveries import CsvSettings
from reeltide.sources.ingest import parse_catalog_records
from reeltide.sources.outputs import require_no_path_overlap, write_csv, write_table
from reeltide.sources.scratch import materialize
from reeltide.sources.tables import read_with_schema

_SUMMARY_INPUT_COLUMNS = (
    "movie_title",
    "review_rating",
    "review_timestamp",
    "sentiment",
)


def collect(
    spark: SparkSession,
    *,
    catalog_files: str,
    snapshots: str,
    output: str,
    country: str = KOREA,
    origin: str = SITE_ORIGIN,
    csv: CsvSettings = CsvSettings(),
) -> JobResult:
    """Extract reviews from page snapshots for one country's films listed in the catalog files.

    ``origin`` is the site's scheme and host. Writes ``reviews`` as CSV, and the tables
    ``skipped_pages`` and ``rejected_titles``.
    """
    files_df = inputs.read_deliveries(spark, catalog_files, "catalog_files")
    snapshots_df = read_with_schema(spark, snapshots, "page_snapshots")
    reviews_df, report = gather_reviews(
        files_df, snapshots_df, output, country, origin, csv
    )
    return finish_job(
        "collect",
        reviews_df,
        written=write_csv(reviews_df, f"{output}/reviews"),
        **report,
    )


def label(
    spark: SparkSession,
    *,
    reviews: str,
    lexicon: str,
    output: str,
    by_stem: bool = False,
    csv: CsvSettings = CsvSettings(),
) -> JobResult:
    """Label every review in a table or CSV files and write the result as CSV.

    ``by_stem`` first learns particles from the reviews, so inflected lexicon words also match.
    """
    require_no_path_overlap(spark, output, reviews, lexicon)
    unlabelled_df = inputs.read_reviews(spark, reviews, [scoring.TEXT_COLUMN], csv)
    base_lexicon = Lexicon.read(spark, lexicon)
    scoring_lexicon = (
        expand_lexicon_with_inflections(base_lexicon, unlabelled_df)
        if by_stem
        else base_lexicon
    )
    labelled_df = materialize(scoring.label(unlabelled_df, scoring_lexicon))
    return finish_job("label", labelled_df, written=write_csv(labelled_df, output))


def summarise(
    spark: SparkSession,
    *,
    reviews: str,
    catalog: str,
    output: str,
    crawl_time: str | None = None,
    quarantine: str | None = None,
    csv: CsvSettings = CsvSettings(),
) -> JobResult:
    """Build the feature table from labelled reviews and write it as CSV, sorted by title.

    Relative timestamps are resolved against ``crawl_time``. It defaults to the ``crawled_at``
    column if the reviews have one, and otherwise to the crawl time of the standard export.
    Invalid records in a CSV catalog go to ``quarantine``, by default ``OUTPUT-rejected``.
    """
    require_no_path_overlap(spark, output, reviews, catalog)
    labelled_df = inputs.read_reviews(spark, reviews, _SUMMARY_INPUT_COLUMNS, csv)
    default_crawl_time = (
        col("crawled_at") if "crawled_at" in labelled_df.columns else EXPORT_CRAWL_TIME
    )
    parsed_df = parse_review_fields(labelled_df, crawl_time or default_crawl_time)
    catalog_df, rejected_df = inputs.read_catalog_and_rejects(spark, catalog, csv)
    features_df = materialize(release_features(parsed_df, catalog_df))
    written_count = write_csv(sort_by_title(features_df), output)
    rejected_count = 0
    if rejected_df is not None:
        quarantine = quarantine or f"{output.rstrip('/')}-rejected"
        require_no_path_overlap(spark, quarantine, reviews, catalog, output)
        rejected_count = write_table(rejected_df, quarantine).size
    return finish_job(
        "summarise", features_df, written=written_count, rejected_titles=rejected_count
    )


def export(spark: SparkSession, *, table: str, output: str) -> JobResult:
    """Export a Parquet table to CSV and return the rows read back from the export."""
    require_no_path_overlap(spark, output, table)
    df = spark.read.parquet(table)
    written_count = write_csv(df, output)
    return finish_job(
        "export", inputs.read_csv(spark, output, dict(df.dtypes)), written=written_count
    )


def gather_reviews(
    files_df: DataFrame,
    snapshots_df: DataFrame,
    output: str,
    country: str,
    origin: str,
    csv: CsvSettings,
) -> JobResult:
    """Extract reviews for ``collect``, writing only skipped pages and rejects to ``output``."""
    records_df = parse_catalog_records(files_df, csv=csv)
    titles_df, rejected_count = quarantine_rejects(
        records_df, f"{output}/rejected_titles"
    )
    fetch_index = FetchIndex(snapshots_df)
    candidates_df = collection.find_candidate_links(
        get_distinct_titles(titles_df), fetch_index, origin
    )
    links_df = materialize(collection.select_link_per_title(candidates_df))
    visits_df = materialize(collection.join_film_pages(links_df, fetch_index))

    failures_df = fetch_index.failures.withColumnRenamed("outcome", "reason")
    skipped_visits_df = collection.get_skipped_visits(visits_df, country)
    skipped_pages_df = failures_df.unionByName(
        skipped_visits_df, allowMissingColumns=True
    )
    skipped_counts = count_by(
        write_table(skipped_pages_df, f"{output}/skipped_pages").rows, "reason"
    )
    reviews_df = collection.extract_collected_reviews(visits_df, country)
    return JobResult(
        reviews_df, {"skipped_pages": skipped_counts, "rejected_titles": rejected_count}
    )
