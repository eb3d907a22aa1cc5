"""Entry points that train each model on the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltide.films.features import compute_period_sums, compute_title_features
from reeltide.models import backtest, reception, timing, topics, word_weights
from reeltide.plans.learning import train
from reeltide.reviews.typed import read_reviews_and_catalog, read_typed_reviews
from reeltide.sources.outputs import write_and_reload
from reeltide.sources.scratch import create_scratch_folder
from reeltide.sources.tables import read_table


def propagate_lexicon_weights(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Infer weights for out-of-lexicon words from nearby words and save entries to ``store``."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    weights = word_weights.propagate_weights(
        read_typed_reviews(spark, data_dir), lexicon
    )
    write_and_reload(word_weights.weights_to_lexicon(weights), store)
    return weights


def learn_lexicon_weights(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Estimate each word's effect on ratings and save it as a lexicon entry in ``store``."""
    weights = word_weights.fit_ridge_weights(read_typed_reviews(spark, data_dir))
    write_and_reload(word_weights.weights_to_lexicon(weights), store)
    return weights


def timing_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's rating, adjusted for when its reviews were written."""
    return timing.timing_adjusted_ratings(*read_reviews_and_catalog(spark, data_dir))


def cluster_film_reception(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Assign each film to one of five reception clusters and save their profiles to ``store``."""
    features = compute_title_features(
        compute_period_sums(*read_reviews_and_catalog(spark, data_dir))
    )
    clustered = reception.cluster_reception(features)
    write_and_reload(reception.describe_clusters(clustered), store)
    return clustered.select("movie_title", "cluster_id", "distance")


def discover_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit review topics and return each film's topic distribution before and after release."""
    return topics.discover_topics(*read_reviews_and_catalog(spark, data_dir))


def learn_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the earlier labelled reviews and predict a label for every review."""
    return _train_and_predict(spark, data_dir, "sentiment")


def impute_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review's rating, imputing missing values from the review text."""
    return _train_and_predict(spark, data_dir, "rating")


def predict_three_week_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's admissions from catalog metadata and reviews through its second week."""
    return _train_and_predict(spark, data_dir, "audience")


def forecast_post_release_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each film's rating after its first week from the reviews up to that point."""
    return _train_and_predict(spark, data_dir, "later-rating")


def backtest_audience_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest, by month, how well the reviews available at each horizon predict admissions."""
    return backtest.backtest_horizons(*read_reviews_and_catalog(spark, data_dir))


def _train_and_predict(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    model_path = f"{create_scratch_folder(spark)}/model"
    return train(spark, target=target, data_dir=data_dir, model=model_path).rows
