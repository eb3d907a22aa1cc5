"""Queries on page snapshots and crawl batches, using the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.crawl import audits, batches, changes, collection, families, site
from reeltide.crawl.snapshots import (
    USABLE_OUTCOME,
    FetchIndex,
    filter_film_pages,
    filter_search_pages,
    classify_fetches,
    filter_usable_fetches,
)
from reeltide.films.catalog import get_distinct_titles
from reeltide.markers import KOREA
from reeltide.operators.extraction import PageLayout, extract_fields, explode_items
from reeltide.schemas import SCRAPED_FIELDS
from reeltide.sources.outputs import write_and_reload
from reeltide.sources.scratch import materialize
from reeltide.sources.tables import read_table


def triage_page_snapshots(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Classify each fetch as usable or by failure reason. Write the failures to ``store``."""
    classified = classify_fetches(_snapshots(spark, data_dir))
    outcomes = materialize(
        classified.select("snapshot_id", "url", "page_kind", "outcome")
    )
    write_and_reload(outcomes.filter(col("outcome") != USABLE_OUTCOME), store)
    return outcomes


def extract_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and absolute link of every hit on the usable search pages."""
    pages = filter_search_pages(filter_usable_fetches(_snapshots(spark, data_dir)))
    hits = site.parse_search_hits(pages.select("snapshot_id", "search_query", "html"))
    return hits.select("snapshot_id", "position", "search_query", "title", "link")


def extract_film_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and country from every usable film page and flag Korean films."""
    details = site.film_details(_load_film_pages(spark, data_dir))
    is_korean = (col("country") == KOREA).alias("is_korean")
    return details.select("snapshot_id", "url", "movie_title", "country", is_korean)


def extract_page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text, rating and raw timestamp of every review on the usable film pages."""
    items = site.explode_review_items(
        site.read_films(_load_film_pages(spark, data_dir))
    )
    return items.select("snapshot_id", "position", "url", "item_id", *SCRAPED_FIELDS)


def extract_site_links(
    spark: SparkSession, data_dir: str, layout: PageLayout = site.NAVIGATION
) -> DataFrame:
    """Extract items from other sites using ``layout``: by default, navigation links and heading."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    items = explode_items(extract_fields(pages, layout))
    return items.select("page_id", "position", *layout.page_fields, *layout.item_fields)


def resolve_film_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one review page link per catalog title from the search results."""
    index = FetchIndex(_snapshots(spark, data_dir))
    return collection.select_link_per_title(
        collection.find_candidate_links(_load_catalog_titles(spark, data_dir), index)
    )


def title_crawl_outcomes(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return the crawl outcome for each catalog title. Write the pages to refetch to ``store``."""
    titles = _load_catalog_titles(spark, data_dir)
    snapshots = _snapshots(spark, data_dir)
    outcomes = materialize(audits.summarize_title_outcomes(titles, snapshots))
    write_and_reload(audits.find_pages_to_refetch(outcomes), store)
    return outcomes


def displaced_korean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Korean films skipped because another film with the same title was selected."""
    return audits.find_displaced_films(
        _load_catalog_titles(spark, data_dir), _snapshots(spark, data_dir)
    )


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of film pages and reviews missing an expected element."""
    return audits.compute_extraction_health(_snapshots(spark, data_dir))


def page_review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews added, edited or removed between consecutive fetches of a film page."""
    return changes.detect_review_changes(_snapshots(spark, data_dir))


def search_title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles that are directly or transitively connected by search results."""
    return families.cluster_related_titles(_snapshots(spark, data_dir))


def flatten_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the crawl workers' review batches, excluding failed and empty visits."""
    return batches.flatten(read_table(spark, data_dir, "review_batches"))


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two collected reviews per film, to spot-check a crawl."""
    return batches.preview(read_table(spark, data_dir, "review_batches"))


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_snapshots")


def _load_film_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_film_pages(filter_usable_fetches(_snapshots(spark, data_dir))).select(
        "snapshot_id", "url", "html"
    )


def _load_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_titles(read_table(spark, data_dir, "film_catalog"))
