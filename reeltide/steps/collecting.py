"""Steps of the collection stage, in execution order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.crawl import batches, collection, site
from reeltide.crawl.snapshots import (
    FetchIndex,
    filter_failed_fetches,
    filter_film_pages,
    newest_per_url,
    filter_search_pages,
    filter_usable_fetches,
)
from reeltide.films.catalog import get_distinct_titles
from reeltide.functions.links import to_absolute_url, to_review_page_url
from reeltide.functions.text import strip_text
from reeltide.operators.extraction import PageLayout, extract_fields, explode_items
from reeltide.operators.joins import lookup_join
from reeltide.schemas import SCRAPED_FIELDS
from reeltide.sources.ingest import filter_accepted, parse_catalog_records
from reeltide.sources.tables import read_table


def decoded_catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid catalog file records, each with its file's detected encoding."""
    return filter_accepted(
        parse_catalog_records(read_table(spark, data_dir, "catalog_files"))
    )


def catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog titles, including duplicates."""
    return read_table(spark, data_dir, "film_catalog").select("movie_title")


def failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skipped fetches with their failure reason."""
    return filter_failed_fetches(_snapshots(spark, data_dir)).select(
        "snapshot_id", "url", "outcome"
    )


def title_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog title with its latest search pages, or nulls if it has none."""
    title = col("search_query").alias("movie_title")
    latest_fetches = newest_per_url(
        filter_usable_fetches(_snapshots(spark, data_dir)).drop("html")
    )
    pages = latest_fetches.select(title, "url", "snapshot_id")
    titles = _read_catalog_titles(spark, data_dir)
    unmatched_titles = titles.join(
        pages.select("movie_title").distinct(), "movie_title", "left_anti"
    )
    matched_pages = lookup_join(pages, titles, ["movie_title"])
    return matched_pages.unionByName(unmatched_titles, allowMissingColumns=True)


def absolute_hit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search hit's ``href`` and the absolute URL it resolves to."""
    hits = explode_items(
        extract_fields(_read_search_pages(spark, data_dir), site.SEARCH_PAGE)
    )
    return hits.select(
        "snapshot_id", "position", "href", to_absolute_url(col("href")).alias("link")
    )


def review_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search hit's link and the URL of the film's review page."""
    hits = site.parse_search_hits(_read_search_pages(spark, data_dir))
    return hits.withColumn("review_link", to_review_page_url(col("link")))


def distinct_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (title, review page) pairs in the search results."""
    return collection.get_distinct_links(
        site.parse_search_hits(_read_search_pages(spark, data_dir))
    )


def listed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hits whose title exactly matches a catalog title."""
    return lookup_join(
        distinct_hits(spark, data_dir),
        _read_catalog_titles(spark, data_dir),
        ["movie_title"],
    )


def one_link_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one link per title in the search results, including titles not in the catalog."""
    return collection.select_link_per_title(distinct_hits(spark, data_dir))


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title from each usable film page, or null if missing."""
    return _extract_page_field(spark, data_dir, "movie_title")


def page_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the value labelled "country" from each usable film page, or null if missing."""
    return _extract_page_field(spark, data_dir, "country")


def korean_film_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable film pages whose country is exactly Korea."""
    films = site.filter_by_country(site.film_details(_read_film_pages(spark, data_dir)))
    return films.select("snapshot_id", "url", "movie_title")


def current_page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews on the latest page of every film, regardless of country."""
    index = FetchIndex(_snapshots(spark, data_dir))
    films = index.read_films(
        index.current.select("snapshot_id", "url"), site.read_films
    )
    return site.explode_review_items(films).select("url", "position", *SCRAPED_FIELDS)


def all_batch_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the review batches of all successful page visits into one table."""
    return batches.flatten(read_table(spark, data_dir, "review_batches")).select(
        *SCRAPED_FIELDS
    )


def stripped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reviews with surrounding whitespace stripped from the scraped fields."""
    stripped_columns = {name: strip_text(col(name)) for name in SCRAPED_FIELDS}
    return read_table(spark, data_dir, "raw_reviews").withColumns(stripped_columns)


def fields_with_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reviews with missing scraped fields filled with placeholders."""
    return site.fill_placeholders(read_table(spark, data_dir, "raw_reviews"))


def _extract_page_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    layout = PageLayout({name: site.FILM_PAGE.page_fields[name]})
    return extract_fields(_read_film_pages(spark, data_dir), layout).drop("items")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_snapshots")


def _read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_search_pages(
        filter_usable_fetches(_snapshots(spark, data_dir))
    ).select("snapshot_id", "html")


def _read_film_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_film_pages(filter_usable_fetches(_snapshots(spark, data_dir))).select(
        "snapshot_id", "url", "html"
    )


def _read_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_titles(read_table(spark, data_dir, "film_catalog"))
