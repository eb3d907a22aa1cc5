"""Release catalog transformations. Different films, or duplicate rows, can share a title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from reeltide.functions.text import coalesce_placeholder
from reeltide.functions.times import (
    ONE_WEEK_DAYS,
    TWO_WEEKS_DAYS,
    release_cutoff,
    parse_release_date,
)
from reeltide.markers import UNKNOWN
from reeltide.operators.joins import lookup_join
from reeltide.reviews.typed import filter_titled


def with_release_dates(catalog: DataFrame) -> DataFrame:
    """Parse ``release_date`` as a date. Malformed values become null."""
    if dict(catalog.dtypes)["release_date"] == "date":
        return catalog
    return catalog.withColumn("release_date", parse_release_date(col("release_date")))


def filter_dated_titles(catalog: DataFrame) -> DataFrame:
    """Keep the catalog rows that have both a title and a release date."""
    return filter_titled(with_release_dates(catalog)).filter(
        col("release_date").isNotNull()
    )


def get_distinct_titles(catalog: DataFrame) -> DataFrame:
    """Return the distinct titles in the catalog."""
    return filter_titled(catalog).select("movie_title").distinct()


def get_first_release_dates(catalog: DataFrame) -> DataFrame:
    """Return the earliest ``release_date`` for each title that has one."""
    return (
        filter_dated_titles(catalog)
        .groupBy("movie_title")
        .agg(F.min("release_date").alias("release_date"))
    )


def lead_entries(catalog: DataFrame) -> DataFrame:
    """Return the primary row for each dated title: earliest release, ties broken by lowest id.

    A missing genre or distributor is filled with ``unknown`` so it can be used as a grouping key.
    """
    entry = struct("release_date", "entry_id", "genre", "distributor", "screens")
    primary_entries = (
        filter_dated_titles(catalog)
        .groupBy("movie_title")
        .agg(F.min(entry).alias("lead"))
    )
    filled = {
        name: coalesce_placeholder(col(name), UNKNOWN)
        for name in ("genre", "distributor")
    }
    return primary_entries.select("movie_title", "lead.*").withColumns(filled)


def annotate_catalog(catalog: DataFrame) -> DataFrame:
    """Return each row's release date, week cutoffs, title row count and primary entry flag."""
    release = col("release_date")
    parsed = with_release_dates(catalog)
    primary = F.min(when(release.isNotNull(), struct("release_date", "entry_id")))
    title_stats = parsed.groupBy("movie_title").agg(
        count("*").alias("title_rows"), primary.alias("lead")
    )
    return lookup_join(parsed, title_stats, ["movie_title"], "left").select(
        "entry_id",
        "movie_title",
        "release_date",
        release_cutoff(release, ONE_WEEK_DAYS).alias("one_week_cutoff"),
        release_cutoff(release, TWO_WEEKS_DAYS).alias("two_week_cutoff"),
        "title_rows",
        col("lead.release_date").alias("first_release"),
        col("entry_id").eqNullSafe(col("lead.entry_id")).alias("is_lead"),
    )
