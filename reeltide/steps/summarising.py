"""Steps of the summarising stage, in execution order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.films.catalog import with_release_dates
from reeltide.films.features import (
    sort_by_title,
    compute_period_sums,
    release_features,
    compute_title_features,
)
from reeltide.functions.tallies import (
    mean_rating,
    positive_ratio,
    build_tally_aggregates,
)
from reeltide.functions.times import (
    ONE_WEEK_DAYS,
    TWO_WEEKS_DAYS,
    before_release,
    release_cutoff,
    is_within_cutoff,
)
from reeltide.operators.joins import lookup_join
from reeltide.reviews.typed import (
    read_reviews_and_catalog,
    read_typed_reviews,
    filter_titled,
)
from reeltide.sources.inputs import read_csv
from reeltide.sources.outputs import write_csv
from reeltide.sources.scratch import create_scratch_folder
from reeltide.sources.tables import read_table


def review_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each labelled review was written."""
    return read_typed_reviews(spark, data_dir).select("line_id", "review_time")


def review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled review's numeric rating."""
    return read_typed_reviews(spark, data_dir).select("line_id", "rating")


def review_polarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled review's sentiment label encoded as 1, 0 or -1."""
    return read_typed_reviews(spark, data_dir).select("line_id", "polarity")


def summary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled reviews with typed columns in place of the scraped ones."""
    return read_typed_reviews(spark, data_dir).drop("review_contents")


def release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's release date."""
    catalog = with_release_dates(read_table(spark, data_dir, "film_catalog"))
    return catalog.select("entry_id", "release_date")


def release_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midnight cutoffs one and two weeks after each catalog row's release date."""
    return release_dates(spark, data_dir).select(
        "entry_id",
        release_cutoff(col("release_date"), ONE_WEEK_DAYS).alias("one_week_cutoff"),
        release_cutoff(col("release_date"), TWO_WEEKS_DAYS).alias("two_week_cutoff"),
    )


def reviews_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each typed review to every catalog row with the same title."""
    catalog = with_release_dates(read_table(spark, data_dir, "film_catalog"))
    return lookup_join(
        summary_columns(spark, data_dir), catalog, ["movie_title"], "left"
    )


def reviews_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review-catalog pairs in which the review precedes the release."""
    in_period = before_release(col("review_time"), col("release_date"))
    return _filter_review_catalog_pairs(spark, data_dir, in_period)


def reviews_through_day(
    spark: SparkSession, data_dir: str, days: int = ONE_WEEK_DAYS
) -> DataFrame:
    """Return the review-catalog pairs reviewed at or before midnight ``days`` after release."""
    in_period = is_within_cutoff(col("review_time"), col("release_date"), days)
    return _filter_review_catalog_pairs(spark, data_dir, in_period)


def rating_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's mean rating over all its reviews."""
    return _select_title_aggregate(spark, data_dir, mean_rating().alias("rating_total"))


def rating_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's mean rating before release."""
    return _select_title_feature(spark, data_dir, "rating_before_release")


def rating_one_week_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's mean rating up to one week after release."""
    return _select_title_feature(spark, data_dir, "rating_one_week_after_release")


def rating_two_week_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's mean rating up to two weeks after release."""
    return _select_title_feature(spark, data_dir, "rating_two_week_after_release")


def positive_ratio_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's net sentiment over all its reviews."""
    return _select_title_aggregate(
        spark, data_dir, positive_ratio().alias("positive_ratio_total")
    )


def positive_ratio_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's net sentiment before release."""
    return _select_title_feature(spark, data_dir, "positive_ratio_before_release")


def positive_ratio_one_week_after_release(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each title's net sentiment up to one week after release."""
    return _select_title_feature(
        spark, data_dir, "positive_ratio_one_week_after_release"
    )


def positive_ratio_two_week_after_release(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each title's net sentiment up to two weeks after release."""
    return _select_title_feature(
        spark, data_dir, "positive_ratio_two_week_after_release"
    )


def catalog_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the features to the catalog, keeping unreviewed films and titles not in the catalog."""
    return release_features(*read_reviews_and_catalog(spark, data_dir))


def features_in_title_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table sorted by title, nulls last."""
    return sort_by_title(catalog_with_features(spark, data_dir))


def features_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as CSV and read it back."""
    features = catalog_with_features(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    write_csv(features, scratch_dir)
    return read_csv(spark, scratch_dir, dict(features.dtypes))


def _filter_review_catalog_pairs(
    spark: SparkSession, data_dir: str, in_period: Column
) -> DataFrame:
    pairs = reviews_with_catalog(spark, data_dir).filter(in_period)
    return pairs.select(
        "line_id", "entry_id", "movie_title", "review_time", "release_date"
    )


def _select_title_aggregate(
    spark: SparkSession, data_dir: str, mean: Column
) -> DataFrame:
    title_aggregates = (
        filter_titled(read_typed_reviews(spark, data_dir))
        .groupBy("movie_title")
        .agg(*build_tally_aggregates())
    )
    return title_aggregates.select("movie_title", mean)


def _select_title_feature(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    period_sums = compute_period_sums(*read_reviews_and_catalog(spark, data_dir))
    return compute_title_features(period_sums).select("movie_title", name)
