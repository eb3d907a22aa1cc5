"""Rule-based sentiment scoring and classification from a review's lexicon entries.

The five rules (capitalization, degree, negation, contrast, exclamation) follow Hutto and Gilbert,
"VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text", ICWSM 2014.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    get,
    least,
    lit,
    regexp_count,
    signum,
    sqrt,
    struct,
    transform,
    upper,
    when,
)

from reeltide.functions.columns import evaluate_once
from reeltide.markers import NEGATIVE, NEUTRAL, POSITIVE

# Lexicon entry kinds.
VALENCE = "valence"
BOOSTER = "booster"
NEGATOR = "negator"
CONTRAST = "contrast"

# Rule weights. Boosters and negators apply to the next three tokens.
ALL_CAPS_BOOST = 0.733
BOOST_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZATION_ALPHA = 15

# Scores with an absolute value below this threshold are neutral.
NEUTRAL_BAND = 0.05

_EPSILON = 1e-9


def compute_token_values(
    text: Column, tokens: Column, lowercase_tokens: Column, entries: Column
) -> Column:
    """Compute the context-adjusted weight of each valence token, with null for other tokens.

    ``lowercase_tokens`` and ``entries`` align with ``tokens``. Each entry is a ``(kind, weight)``
    struct or null.
    """

    def score_token(entry: Column, position: Column, review_context: Column) -> Column:
        token = get(tokens, position)
        is_all_caps = (token != get(lowercase_tokens, position)) & (
            token == upper(token)
        )
        emphasis = when(
            review_context["mixed_case"] & is_all_caps, ALL_CAPS_BOOST
        ).otherwise(0.0)
        factor = (
            when(review_context["contrast_at"] < 0, 1.0)
            .when(position < review_context["contrast_at"], BEFORE_CONTRAST_WEIGHT)
            .otherwise(AFTER_CONTRAST_WEIGHT)
        )
        for distance, decay in BOOST_BY_DISTANCE.items():
            prev_entry = get(entries, position - distance)
            emphasis += when(
                prev_entry["kind"] == BOOSTER, prev_entry["weight"] * decay
            ).otherwise(0.0)
            factor *= when(prev_entry["kind"] == NEGATOR, NEGATION_FACTOR).otherwise(
                1.0
            )
        weight = entry["weight"]
        return when(
            entry["kind"] == VALENCE, (weight + signum(weight) * emphasis) * factor
        )

    context = struct(
        ((tokens != lowercase_tokens) & text.rlike(r"\p{Ll}")).alias("mixed_case"),
        (array_position(entries["kind"], CONTRAST) - 1).alias("contrast_at"),
    )
    return evaluate_once(
        context,
        lambda review_context: transform(
            entries,
            lambda entry, position: score_token(entry, position, review_context),
        ),
    )


def compute_compound_score(text: Column, token_values: Column) -> Column:
    """Sum the token values, apply the exclamation boost and normalize the result to [-1, 1]."""
    exclamation_count = least(regexp_count(text, lit("!")), lit(MAX_EXCLAMATIONS))

    def normalize_score(total: Column) -> Column:
        amplified = total + signum(total) * EXCLAMATION_BOOST * exclamation_count
        score = evaluate_once(
            amplified, lambda s: F.round(s / sqrt(s * s + NORMALIZATION_ALPHA), 4)
        )
        return when(F.abs(total) < _EPSILON, 0.0).otherwise(score)

    return aggregate(
        token_values, lit(0.0), lambda acc, x: coalesce(acc + x, acc), normalize_score
    )


def classify_sentiment(
    compound: Column, threshold: float | Column = NEUTRAL_BAND
) -> Column:
    """Label a score positive if >= ``threshold``, negative if <= ``-threshold``, else neutral."""
    return evaluate_once(
        compound,
        lambda score: when(score >= threshold, POSITIVE)
        .when(score <= -threshold, NEGATIVE)
        .otherwise(NEUTRAL),
    )


def label_to_polarity(label: Column) -> Column:
    """Map the positive label to 1, the negative label to -1 and all else, including null, to 0."""
    return when(label == POSITIVE, 1).when(label == NEGATIVE, -1).otherwise(0)
