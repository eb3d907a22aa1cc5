"""Tests for word counts aggregated by film. All reviews are synthetic."""

from math import sqrt

import pytest
from pyspark.sql.functions import col, lit, when

from reeltide.language.queries import lexicon_candidates, review_vocabulary
from reeltide.language.vocabulary import build_vocabulary
from reeltide.markers import NO_TEXT
from reeltide.operators.sizing import (
    ROWS_PER_TASK_SETTING,
    estimate_input_bytes,
    estimate_scan_tasks,
)
from reeltide.session import settings
from tests.support import assert_same_rows, create_df, count_shuffled_rows, write_tables

LEXICON = [("good", "valence", 2.0)]
SENTENCE = "a b c d e f g h i j"


def make_raw_reviews(rows):
    return [(1, title, text, None, None, None) for title, text in rows]


def make_labelled_reviews(rows):
    return [(1, title, text, rating, None, None) for title, text, rating in rows]


@pytest.fixture(params=["500000", "2"], ids=["no hot title", "hot titles"])
def any_heat(request, spark):
    with settings(spark, {ROWS_PER_TASK_SETTING: request.param}):
        yield


def test_vocabulary_handles_null_empty_and_duplicate_rows(spark, tmp_path, any_heat):
    reviews = [
        *[("a", "Good good plot")] * 3,
        *[(None, "good alone")] * 3,
        *[
            ("", "plot"),
            ("A", "plot"),
            ("b", None),
            ("b", ""),
            ("c", NO_TEXT),
            (None, None),
        ],
    ]
    data_dir = write_tables(
        tmp_path, raw_reviews=make_raw_reviews(reviews), sentiment_lexicon=LEXICON
    )
    expected = [
        ("good", 9, 6, 1, "valence"),
        ("plot", 5, 5, 3, None),
        ("alone", 3, 3, 0, None),
    ]
    assert_same_rows(review_vocabulary(spark, data_dir), expected)


def test_vocabulary_is_empty_without_reviews(spark, tmp_path):
    assert_same_rows(review_vocabulary(spark, write_tables(tmp_path)), [])


def test_vocabulary_shuffles_reviews_instead_of_tokens(spark, tmp_path):
    reviews = make_raw_reviews((f"film {n}", SENTENCE) for n in range(100))
    assert (
        count_shuffled_rows(
            review_vocabulary(spark, write_tables(tmp_path, raw_reviews=reviews))
        )
        < 200
    )


def test_candidates_handle_null_empty_unrated_and_duplicate_rows(
    spark, tmp_path, any_heat
):
    # Eight ratings of 10 and eight of 2 have a mean of 6 and a population standard deviation of 4.
    reviews = [
        *[
            (title, "Neat neat good rare", "10")
            for title in ("a", "a", "A", "b", "c", None, None)
        ],
        ("", "neat good", "10"),
        *[("a", text, "2") for text in (None, "", NO_TEXT, "!!")] * 2,
        *[("d", "neat rare", None), ("e", "neat rare", "NaN"), (None, "neat", "9점")],
    ]
    data_dir = write_tables(
        tmp_path,
        labelled_reviews=make_labelled_reviews(reviews),
        sentiment_lexicon=LEXICON,
    )
    assert_same_rows(
        lexicon_candidates(spark, data_dir), [("neat", 8, 5, 10.0, sqrt(8))]
    )


def test_candidates_are_empty_without_reviews(spark, tmp_path):
    assert_same_rows(lexicon_candidates(spark, write_tables(tmp_path)), [])


def test_candidates_shuffle_rated_reviews_instead_of_tokens(spark, tmp_path):
    reviews = make_labelled_reviews(
        (f"film {n}", SENTENCE, str(n) if n < 100 else None) for n in range(300)
    )
    data_dir = write_tables(tmp_path, labelled_reviews=reviews)
    assert count_shuffled_rows(lexicon_candidates(spark, data_dir)) < 200


@pytest.mark.parametrize("title", ["a", None])
def test_skewed_title_is_not_shuffled_to_one_partition(spark, title):
    title_col = when(col("id") % 5 == 0, title).otherwise(col("id").cast("string"))
    reviews_df = spark.createDataFrame([(n,) for n in range(5000)], "id int")
    reviews_df = reviews_df.select(
        title_col.alias("movie_title"), lit("good").alias("review_contents")
    )
    vocabulary_df = build_vocabulary(
        reviews_df, create_df(spark, "sentiment_lexicon", LEXICON)
    )
    assert count_shuffled_rows(vocabulary_df) < 4100
    assert_same_rows(
        vocabulary_df, [("good", 5000, 5000, 4000 + (title is not None), "valence")]
    )


def test_scan_task_estimate_scales_with_input_size(spark):
    df = spark.range(10**6)
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(estimate_input_bytes(df) // 100)},
    ):
        assert estimate_scan_tasks(df) == 101
        assert (
            estimate_scan_tasks(spark.range(10))
            == spark.sparkContext.defaultParallelism
        )
