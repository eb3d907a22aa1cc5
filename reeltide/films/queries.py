"""Film queries over the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltide.films import catalog, features, market, periods, ratings, spelling, trends
from reeltide.language.lexicon import Lexicon
from reeltide.language.scoring import label
from reeltide.reviews.typed import (
    read_reviews_and_catalog,
    read_typed_reviews,
    parse_review_fields,
)
from reeltide.sources.tables import read_table


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's release date, week cutoffs and the row count for its title."""
    return catalog.annotate_catalog(read_table(spark, data_dir, "film_catalog"))


def review_release_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its catalog rows and flag the release periods it falls in."""
    return periods.assign_review_periods(*read_reviews_and_catalog(spark, data_dir))


def release_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean rating and its standard error per film and non-overlapping period."""
    return periods.compute_period_stats(*read_reviews_and_catalog(spark, data_dir))


def release_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cumulative metrics per film, from a week before release to four weeks after."""
    return periods.release_curves(*read_reviews_and_catalog(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's point-in-time metrics as of release and one and two weeks later."""
    lexicon = Lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    review_versions = parse_review_fields(
        label(read_table(spark, data_dir, "raw_reviews"), lexicon)
    )
    return periods.point_in_time_features(
        review_versions, read_table(spark, data_dir, "film_catalog")
    )


def attribute_namesake_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for films that share a title, attributing reviews to the nearest release."""
    return periods.compute_metrics_by_nearest_release(
        *read_reviews_and_catalog(spark, data_dir)
    )


def approx_review_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-genre quantiles of hours from release to review."""
    return periods.compute_review_age_quantiles(
        *read_reviews_and_catalog(spark, data_dir)
    )


def match_unlisted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each reviewed title missing from the catalog to its closest catalog title."""
    return spelling.match_unlisted_titles(*read_reviews_and_catalog(spark, data_dir))


def film_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's rating quartiles, extreme rating shares and label-rating correlation."""
    return ratings.compute_rating_profile(read_typed_reviews(spark, data_dir))


def top_films_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films per genre and year, ranked by Bayesian average rating."""
    return ratings.rank_top_films(*read_reviews_and_catalog(spark, data_dir))


def bootstrap_rating_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the mean rating of each film with 10+ ratings."""
    return ratings.compute_rating_intervals(read_typed_reviews(spark, data_dir))


def daily_film_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's daily review volume and rolling seven-day rating and net sentiment."""
    return trends.compute_daily_trends(read_typed_reviews(spark, data_dir))


def review_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a film's review volume spikes and classify them by rating shift."""
    return trends.detect_burst_days(read_typed_reviews(spark, data_dir))


def genre_year_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review metrics by genre and release year, with subtotals and a grand total."""
    return market.genre_year_subtotals(*read_reviews_and_catalog(spark, data_dir))


def distributor_hype_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each distributor's mean rating before release and in the two-week opening period."""
    return market.compute_hype_gap(*read_reviews_and_catalog(spark, data_dir))


def opening_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's share of all reviews in its opening two weeks, with competitor stats."""
    return market.compute_share_of_voice(*read_reviews_and_catalog(spark, data_dir))


def feature_audience_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each of the eight release features with three-week admissions."""
    release_features = features.release_features(
        *read_reviews_and_catalog(spark, data_dir)
    )
    return market.compute_audience_correlations(release_features)
