"""Audits of lexicon coverage and of agreement with stored labels and ratings."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from reeltide.functions.numbers import parse_rating
from reeltide.functions.sentiment import classify_sentiment
from reeltide.functions.text import detect_writing_system
from reeltide.language.lexicon import Lexicon
from reeltide.language.scoring import TEXT_COLUMN, score_reviews
from reeltide.markers import LABELS, NEGATIVE, NEUTRAL, POSITIVE, UNKNOWN

_LOW_RATING_THRESHOLD = 4
_HIGH_RATING_THRESHOLD = 7


def compute_lexicon_coverage(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute coverage per writing system, counting neutral reviews and those with no valence token."""
    return (
        score_reviews(reviews, lexicon)
        .groupBy(detect_writing_system(col(TEXT_COLUMN)).alias("script"))
        .agg(
            count("*").alias("reviews"),
            F.sum("all_tokens").alias("tokens"),
            F.sum("valence_tokens").alias("valence_tokens"),
            count_if(col("valence_tokens") == 0).alias("unscored"),
            count(when(classify_sentiment(col("compound")) == NEUTRAL, 1)).alias(
                "neutral"
            ),
        )
        .withColumn("coverage", (col("reviews") - col("unscored")) / col("reviews"))
    )


def label_agreement(labelled_reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count reviews by stored label, lexicon label and rating band."""
    stored_label = col("sentiment")
    rating = parse_rating(col("review_rating"))
    rating_band = (
        when(rating.isNull(), "none")
        .when(rating >= _HIGH_RATING_THRESHOLD, "high")
        .when(rating < _LOW_RATING_THRESHOLD, "low")
        .otherwise("middle")
    )
    label_total = F.sum("reviews").over(Window.partitionBy("stored_label"))
    return (
        score_reviews(labelled_reviews, lexicon)
        .groupBy(
            when(stored_label.isin(*LABELS), stored_label)
            .otherwise(UNKNOWN)
            .alias("stored_label"),
            classify_sentiment(col("compound")).alias("lexicon_label"),
            rating_band.alias("rating_band"),
        )
        .agg(count("*").alias("reviews"))
        .withColumn("label_share", col("reviews") / label_total)
    )


def threshold_sweep(
    labelled_reviews: DataFrame,
    lexicon: Lexicon,
    threshold_pcts: Iterable[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute accuracy and macro F1 against the stored labels for each neutral threshold.

    Scores have four decimal places, so the thresholds are evaluated on a histogram of bounded size.
    """
    actual = col("sentiment")
    predicted = col("new_label")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def compute_f1(label: str) -> Column:
        true_positives = count_where((actual == label) & (predicted == label))
        denominator = count_where(actual == label) + count_where(predicted == label)
        return zeroifnull(try_divide(2 * true_positives, denominator))

    return (
        score_reviews(labelled_reviews.filter(actual.isin(*LABELS)), lexicon)
        .groupBy("sentiment", "compound")
        .count()
        .withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .withColumn(
            "new_label", classify_sentiment(col("compound"), col("threshold_pct") / 100)
        )
        .groupBy("threshold_pct")
        .agg(
            count_where(predicted == POSITIVE).alias("positive"),
            count_where(predicted == NEGATIVE).alias("negative"),
            count_where(predicted == NEUTRAL).alias("neutral"),
            (count_where(predicted == actual) / F.sum("count")).alias("accuracy"),
            (sum(map(compute_f1, LABELS)) / len(LABELS)).alias("macro_f1"),
        )
    )
