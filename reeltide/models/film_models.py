"""Models that predict a film's admissions and later rating from data known soon after release."""

from functools import partial

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, log, log1p, month, when, zeroifnull

from reeltide.films.catalog import lead_entries, filter_dated_titles, with_release_dates
from reeltide.films.features import aggregate_by_day_slot
from reeltide.functions.numbers import clamp
from reeltide.functions.tallies import TALLY_COLUMNS, sum_tallies_where, mean_rating
from reeltide.functions.times import (
    ONE_WEEK_DAYS,
    TWO_WEEKS_DAYS,
    before_release,
    is_within_cutoff,
)
from reeltide.models.supervised import (
    PredictionTask,
    fit_ridge,
    regression_error,
    split_by_time,
)
from reeltide.operators.joins import lookup_join
from reeltide.reviews.typed import parse_review_fields
from reeltide.reviews.validation import MAX_RATING, MIN_RATING

TEST_START_DATE = "2023-05-01"

# Number of hash buckets shared by the genre, distributor and month features.
CATEGORY_HASH_BUCKETS = 256
# Just above the log of the largest audience value the catalog can store.
LOG_AUDIENCE_LIMIT = 44.0

# Pseudo-count that shrinks small-sample means towards the values of a typical film.
_PRIOR_REVIEWS = 3
_TYPICAL_RATING = 6.5
_TYPICAL_LOG_SCREENS = 4.5


def _build_audience_examples(
    labelled: DataFrame, catalog: DataFrame, slots: int = CATEGORY_HASH_BUCKETS
) -> DataFrame:
    """Build one example per dated catalog row from reviews up to two weeks after its release."""
    join_keys = ["movie_title", "release_date"]
    within_cutoff = is_within_cutoff(
        col("review_time"), col("release_date"), TWO_WEEKS_DAYS
    )
    early_tallies = (
        aggregate_by_day_slot(parse_review_fields(labelled))
        .join(filter_dated_titles(catalog).select(*join_keys).distinct(), "movie_title")
        .groupBy(*join_keys)
        .agg(sum_tallies_where(within_cutoff).alias("early"))
    )
    entries = with_release_dates(catalog).filter(col("release_date").isNotNull())
    audience = col("audience_3weeks")
    films = (
        lookup_join(entries, early_tallies, join_keys, "left")
        .withColumn("target", when(audience >= 0, log1p(audience)))
        .withColumn(
            "data_split", split_by_time(col("release_date"), TEST_START_DATE, "unknown")
        )
        .withColumn("month", month("release_date").cast("string"))
    )
    examples = _with_features(
        films, ["genre", "distributor", "month"], _reception_features("early"), slots
    )
    return examples.select(
        "entry_id", "audience_3weeks", "data_split", "target", "features"
    )


def _format_audience_predictions(
    predicted: DataFrame, log_limit: float = LOG_AUDIENCE_LIMIT
) -> DataFrame:
    audience = expm1(clamp(col("prediction"), 0.0, log_limit))
    return predicted.select(
        "entry_id",
        "data_split",
        "audience_3weeks",
        audience.alias("predicted_audience"),
    )


def _build_later_rating_examples(
    labelled: DataFrame, catalog: DataFrame, slots: int = CATEGORY_HASH_BUCKETS
) -> DataFrame:
    """Build one example per title rated by the end of its first week.

    The target is null unless the title has at least three later ratings.
    """
    review_time = col("review_time")
    release_date = col("release_date")
    within_cutoff = is_within_cutoff(review_time, release_date, ONE_WEEK_DAYS)
    primary_entries = lead_entries(catalog)
    films = (
        aggregate_by_day_slot(parse_review_fields(labelled))
        .join(primary_entries, "movie_title")
        .groupBy(*primary_entries.columns)
        .agg(
            sum_tallies_where(before_release(review_time, release_date)).alias(
                "advance"
            ),
            sum_tallies_where(within_cutoff).alias("early"),
            sum_tallies_where(~within_cutoff).alias("later"),
        )
        .filter(col("early.rated") > 0)
        .withColumn("target", when(col("later.rated") >= 3, mean_rating(col("later"))))
        .withColumn(
            "data_split", split_by_time(release_date, TEST_START_DATE, "unknown")
        )
    )
    advance_share = zeroifnull("advance.rated") / (col("early.rated") + _PRIOR_REVIEWS)
    numeric_features = {**_reception_features("early"), "advance_share": advance_share}
    examples = _with_features(films, ["genre", "distributor"], numeric_features, slots)
    return examples.select("movie_title", "data_split", "target", "features")


def _format_later_rating_predictions(predicted: DataFrame) -> DataFrame:
    return predicted.select(
        "movie_title",
        "data_split",
        col("target").alias("later_rating"),
        clamp(col("prediction"), MIN_RATING, MAX_RATING).alias("predicted_rating"),
    )


def _reception_features(tallies_col: str) -> dict[str, Column]:
    """Build volume, rating and net sentiment features, all 0 for a film without reviews."""
    num_reviews, num_rated, rating_sum, num_positive, num_negative = (
        zeroifnull(col(tallies_col)[name]) for name in TALLY_COLUMNS
    )
    return {
        "volume": log1p(num_reviews),
        "rating_lead": (rating_sum - _TYPICAL_RATING * num_rated)
        / (num_rated + _PRIOR_REVIEWS),
        "net_sentiment": (num_positive - num_negative) / (num_reviews + _PRIOR_REVIEWS),
    }


def _with_features(
    films: DataFrame,
    categorical_cols: list[str],
    numeric_features: dict[str, Column],
    slots: int,
) -> DataFrame:
    log_screens = when(col("screens") > 0, log("screens"))
    numeric_features = {
        **numeric_features,
        "log_screens": zeroifnull(log_screens - _TYPICAL_LOG_SCREENS),
        "screens_unknown": log_screens.isNull().cast("double"),
    }
    hasher = FeatureHasher(
        inputCols=categorical_cols, outputCol="hashed", numFeatures=slots
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "hashed"], outputCol="features"
    )
    return assembler.transform(hasher.transform(films.withColumns(numeric_features)))


AUDIENCE_TASK = PredictionTask(
    _build_audience_examples,
    partial(fit_ridge, penalty=5.0, default=0.0),
    LinearRegressionModel.load,
    _format_audience_predictions,
    regression_error,
)

LATER_RATING_TASK = PredictionTask(
    _build_later_rating_examples,
    partial(fit_ridge, penalty=20.0, default=_TYPICAL_RATING),
    LinearRegressionModel.load,
    _format_later_rating_predictions,
    regression_error,
)
