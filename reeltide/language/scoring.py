"""Tokenising, scoring and labelling review DataFrames. All input rows and columns are preserved."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, array_join, col, lower, size, transform

from reeltide.functions.sentiment import (
    compute_compound_score,
    classify_sentiment,
    compute_token_values,
)
from reeltide.functions.text import extract_tokens
from reeltide.language.lexicon import Lexicon
from reeltide.operators.sizing import spread
from reeltide.schemas import require_columns

TEXT_COLUMN = "review_contents"


def tokenize(reviews: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``processed_text``, the tokens joined with single spaces."""
    tokenized = spread(reviews).withColumn("tokens", extract_tokens(col(TEXT_COLUMN)))
    return tokenized.withColumn("processed_text", array_join("tokens", " "))


def with_token_values(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add lower-cased ``_tokens`` and their ``_values``, which are null for non-valence tokens."""
    with_entries = with_lexicon_entries(reviews, lexicon)
    return with_entries.withColumn("_values", _token_values_expr()).drop(
        "_as_written", "_entries"
    )


def with_lexicon_entries(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add original-case tokens (``_as_written``), lower-cased ``_tokens`` and their ``_entries``."""
    require_columns(reviews, [TEXT_COLUMN], "the review table")
    tokenized = (
        spread(reviews)
        .withColumn("_as_written", extract_tokens(col(TEXT_COLUMN)))
        .withColumn("_tokens", transform("_as_written", lambda token: lower(token)))
    )
    return lexicon.look_up(tokenized, "_tokens", into="_entries")


def score_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the ``compound`` score (-1 to 1) and the ``all_tokens`` and ``valence_tokens`` counts."""
    score_columns = {
        "all_tokens": size("_values").cast("bigint"),
        "valence_tokens": size(array_compact("_values")).cast("bigint"),
        "compound": _compound_score_expr(),
    }
    return (
        with_token_values(reviews, lexicon)
        .withColumns(score_columns)
        .drop("_tokens", "_values")
    )


def label(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace ``sentiment``. Reviews with no text or no lexicon matches are neutral."""
    with_values = with_token_values(reviews, lexicon)
    return with_values.withColumn(
        "sentiment", classify_sentiment(_compound_score_expr())
    ).drop("_tokens", "_values")


def score_and_label(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace both ``compound`` and ``sentiment``."""
    scored = score_reviews(reviews, lexicon).drop("all_tokens", "valence_tokens")
    return scored.withColumn("sentiment", classify_sentiment(col("compound")))


# Building the scoring expressions takes about a thousand JVM calls, too many to repeat per batch.
@cache
def _token_values_expr() -> Column:
    return compute_token_values(
        col(TEXT_COLUMN), col("_as_written"), col("_tokens"), col("_entries")
    )


@cache
def _compound_score_expr() -> Column:
    return compute_compound_score(col(TEXT_COLUMN), col("_values"))
