"""Models that predict a review's sentiment label and rating from its text alone."""

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from reeltide.functions.numbers import clamp, parse_rating
from reeltide.functions.text import (
    HANGUL_SYLLABLE_PATTERN,
    text_or_empty,
    extract_tokens,
)
from reeltide.language.scoring import TEXT_COLUMN
from reeltide.markers import LABELS
from reeltide.models.supervised import (
    TEST,
    PredictionTask,
    make_placeholder_examples,
    fit_ridge,
    regression_error,
    split_by_time,
)
from reeltide.operators.sizing import spread
from reeltide.reviews.typed import parse_review_fields
from reeltide.reviews.validation import MAX_RATING, MIN_RATING

TEST_START_DATE = "2023-07-01"
_NUM_HASH_FEATURES = 1 << 16
_CLASSIFIER_PENALTY = 4.0


def _with_text_features(reviews: DataFrame) -> DataFrame:
    """Hash tokens and Hangul stems (words minus a possible particle) into binary features."""
    text = lower(text_or_empty(col(TEXT_COLUMN)))
    stems = regexp_extract_all(
        text, lit(f"({HANGUL_SYLLABLE_PATTERN}{{2,}}){HANGUL_SYLLABLE_PATTERN}"), 1
    )
    hasher = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    with_terms = spread(reviews).withColumn(
        "terms", concat(extract_tokens(text), stems)
    )
    return hasher.transform(with_terms).select(
        "line_id", "data_split", "target", "features"
    )


def _build_examples(
    labelled: DataFrame, target: Column, null_target_split: str
) -> DataFrame:
    reviews = parse_review_fields(labelled.withColumn("target", target))
    split = split_by_time(col("review_time"), TEST_START_DATE, null_target_split)
    return _with_text_features(reviews.withColumn("data_split", split))


def _build_sentiment_examples(labelled: DataFrame) -> DataFrame:
    label_position = array_position(lit(list(LABELS)), col("sentiment"))
    return _build_examples(
        labelled, when(label_position > 0, label_position - 1.0), "unlabelled"
    )


def _fit_classifier(
    training: DataFrame, iterations: int = 20
) -> LogisticRegressionModel:
    """Fit a softmax regression, adding one placeholder per label so all three classes exist."""
    placeholders = make_placeholder_examples(training, range(len(LABELS)))
    classifier = LogisticRegression(
        labelCol="target",
        family="multinomial",
        regParam=_CLASSIFIER_PENALTY / (training.count() + len(LABELS)),
        standardization=False,
        maxIter=iterations,
    )
    return classifier.fit(training.union(placeholders))


def _format_sentiment_predictions(predicted: DataFrame) -> DataFrame:
    return predicted.select(
        "line_id",
        "data_split",
        get(lit(list(LABELS)), col("prediction").cast("int")).alias("predicted"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def _evaluate_accuracy(predicted: DataFrame) -> dict:
    """Compute test accuracy and the test set's majority-class baseline."""
    target = col("target")
    class_frequencies = [avg((target == i).cast("int")) for i in range(len(LABELS))]
    metrics = predicted.filter(col("data_split") == TEST).select(
        count("*").alias("test_rows"),
        avg((col("prediction") == target).cast("int")).alias("test_accuracy"),
        greatest(*class_frequencies).alias("baseline_accuracy"),
    )
    return metrics.first().asDict()


def _build_rating_examples(labelled: DataFrame) -> DataFrame:
    return _build_examples(labelled, parse_rating(col("review_rating")), "missing")


def _format_rating_predictions(predicted: DataFrame) -> DataFrame:
    predicted_rating = clamp(col("prediction"), MIN_RATING, MAX_RATING)
    return predicted.select(
        "line_id",
        "data_split",
        col("target").alias("rating"),
        predicted_rating.alias("predicted_rating"),
        coalesce("target", predicted_rating).alias("filled_rating"),
    )


SENTIMENT_TASK = PredictionTask(
    _build_sentiment_examples,
    _fit_classifier,
    LogisticRegressionModel.load,
    _format_sentiment_predictions,
    _evaluate_accuracy,
)

RATING_TASK = PredictionTask(
    _build_rating_examples,
    partial(fit_ridge, penalty=20.0, default=(MIN_RATING + MAX_RATING) / 2),
    LinearRegressionModel.load,
    _format_rating_predictions,
    regression_error,
)
