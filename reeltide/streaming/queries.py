"""Queries that backfill each streaming job from a full standard table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from reeltide.sources.replay import prepare_backlog
from reeltide.sources.scratch import create_scratch_folder
from reeltide.sources.tables import table_path
from reeltide.streaming import pages, reviews
from reeltide.streaming.feed import ParquetFileSource


def stream_label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and label the raw review sightings as they arrive."""
    feed = _create_backfill_source(spark, data_dir, "raw_reviews")
    lexicon_path = table_path(data_dir, "sentiment_lexicon")
    return reviews.label_stream(
        spark, feed=feed, lexicon=lexicon_path, store=create_scratch_folder(spark)
    )


def stream_release_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the release features of every reviewed title."""
    feed = _create_backfill_source(spark, data_dir, "labelled_reviews")
    catalog_path = table_path(data_dir, "film_catalog")
    return reviews.feature_stream(
        spark, feed=feed, catalog=catalog_path, store=create_scratch_folder(spark)
    )


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily label counts and mean rating per title, excluding reviews crawled late."""
    feed = _create_backfill_source(spark, data_dir, "raw_reviews")
    lexicon_path = table_path(data_dir, "sentiment_lexicon")
    store = create_scratch_folder(spark)
    return reviews.daily_sentiment_stream(
        spark, feed=feed, lexicon=lexicon_path, store=store
    )


def stream_review_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's waves (sessions) of at least three reviews, with size and sentiment."""
    feed = _create_backfill_source(spark, data_dir, "labelled_reviews")
    return reviews.wave_stream(spark, feed=feed, store=create_scratch_folder(spark))


def stream_page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every review ever seen on a Korean film's page."""
    feed = _create_backfill_source(spark, data_dir, "page_snapshots")
    return pages.page_review_stream(
        spark, feed=feed, store=create_scratch_folder(spark)
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches and failures per sliding hour and page kind, flagging high failure rates."""
    feed = _create_backfill_source(spark, data_dir, "page_snapshots")
    return pages.fetch_health_stream(
        spark, feed=feed, store=create_scratch_folder(spark)
    )


def stream_hit_fetch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search result link and the delay until its page was fetched, if within a day."""
    feed = _create_backfill_source(spark, data_dir, "page_snapshots")
    return pages.fetch_delay_stream(
        spark, feed=feed, store=create_scratch_folder(spark)
    )


def _create_backfill_source(
    spark: SparkSession, data_dir: str, table: str
) -> ParquetFileSource:
    backlog = prepare_backlog(spark, data_dir, table)
    return ParquetFileSource(backlog.folder, backlog.files_per_load)
