"""Test that approximate queries match exact results within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reeltide.films.queries import (
    approx_review_age_quantiles,
    bootstrap_rating_intervals,
)
from reeltide.language.queries import approx_frequent_phrases
from reeltide.reviews.distinct import distinct_reviews, build_monthly_sketches
from reeltide.reviews.queries import approx_distinct_reviews
from tests.brute_force import tokenize
from tests.support import as_tuples, assert_same_rows, run_plain_sql, read_table_rows


@pytest.fixture(scope="module")
def reviews(odd_dir):
    return run_plain_sql("normalize_reviews", odd_dir).to_pylist()


def test_distinct_reviews(spark, odd_dir):
    ids_by_group = defaultdict(list)
    for row in read_table_rows(odd_dir, "raw_reviews"):
        title = row["movie_title"]
        month = row["crawled_at"].date().replace(day=1)
        if title is not None:
            levels = [
                ("film_month", title, month),
                ("film", title, None),
                ("month", None, month),
            ]
            for group in [*levels, ("all", None, None)]:
                ids_by_group[group].append(row["review_id"])

    actual = {
        row[:3]: row[3:] for row in as_tuples(approx_distinct_reviews(spark, odd_dir))
    }
    assert actual == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for group, ids in ids_by_group.items()
    }


def test_duplicate_rows_do_not_change_estimates(spark):
    reviews_df = spark.range(0, 60_000, numPartitions=1).select(
        col("id").alias("review_id"),
        lit("가").alias("movie_title"),
        lit("2023-03-01").cast("timestamp_ntz").alias("crawled_at"),
    )
    baseline, with_duplicates = (
        as_tuples(
            distinct_reviews(build_monthly_sketches(df)).select("distinct_reviews")
        )
        for df in (reviews_df, reviews_df.union(reviews_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert baseline == [(pytest.approx(60_000, rel=0.05),)] * 4


def test_review_age_quantiles(spark, odd_dir, reviews):
    primary_entries = {
        row["movie_title"]: row
        for row in run_plain_sql("lead_entries", odd_dir).to_pylist()
    }
    ages = defaultdict(list)
    for review in reviews:
        if review["review_time"] and (
            entry := primary_entries.get(review["movie_title"])
        ):
            age = review["review_time"] - entry["released_at"]
            ages[entry["genre"]].append(age / timedelta(hours=1))

    actual = as_tuples(approx_review_age_quantiles(spark, odd_dir))
    assert len(actual) == 6 * len(ages)
    for genre, percent, count, age in actual:
        ranks = [
            n for n, value in enumerate(sorted(ages[genre]), start=1) if value == age
        ]
        assert count == len(ages[genre])
        assert (
            min(abs(rank - count * percent / 100) for rank in ranks)
            <= 0.005 * count + 1
        )


def test_frequent_phrases(spark, odd_dir):
    texts = [
        tokenize(row["review_contents"])
        for row in read_table_rows(odd_dir, "raw_reviews")
    ]
    exact = Counter(" ".join(bigram) for text in texts for bigram in pairwise(text))
    actual = dict(as_tuples(approx_frequent_phrases(spark, odd_dir)))
    max_error = 0.0001 * exact.total()
    assert {
        phrase for phrase, count in exact.items() if count >= 2 * max_error
    } <= actual.keys()
    assert all(
        abs(actual[phrase] - exact[phrase]) <= max_error <= exact[phrase]
        for phrase in actual
    )


def test_bootstrap_rating_intervals(spark, odd_dir, reviews):
    ratings = defaultdict(list)
    for review in reviews:
        if review["movie_title"] is not None and review["rating"] is not None:
            ratings[review["movie_title"]].append(review["rating"])
    actual = as_tuples(bootstrap_rating_intervals(spark, odd_dir))
    exact = [
        (title, len(values), np.mean(values))
        for title, values in ratings.items()
        if len(values) >= 10
    ]
    assert_same_rows([row[:3] for row in actual], exact)
    assert_same_rows(bootstrap_rating_intervals(spark, odd_dir), actual)

    rng, within_bounds = np.random.default_rng(5), []
    for title, count, _, low, high in actual:
        means = rng.choice(ratings[title], (4_000, count)).mean(axis=1)
        q1, q5, q95, q99 = np.quantile(means, [0.01, 0.05, 0.95, 0.99])
        within_bounds.append(
            q1 - 0.05 <= low <= q5 + 0.05 and q95 - 0.05 <= high <= q99 + 0.05
        )
        assert min(ratings[title]) <= low <= high <= max(ratings[title])
    assert np.mean(within_bounds) >= 0.95
