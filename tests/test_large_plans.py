"""Tests for data exchange between executors when inputs are too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import avg, col, lit

from reeltide.models.word_matrix import word_matrix
from reeltide.named_queries import named_queries
from reeltide.session import settings
from reeltide.sources import scratch
from reeltide.sources.tables import read_table
from tests.support import (
    FORCE_SPLIT_CONF,
    as_tuples,
    assert_same_rows,
    get_physical_plan,
)

CRAWL_QUERIES = [
    "collect_reviews",
    "current_page_reviews",
    "displaced_korean_films",
    "page_review_changes",
    "plan_next_crawl",
    "resolve_film_links",
    "search_title_families",
    "title_crawl_outcomes",
    "title_search_pages",
]
# Other queries whose large-input plan has no reference SQL to check against.
QUERIES_WITHOUT_SQL = [
    "approx_review_age_quantiles",
    "predict_three_week_audience",
    "propagate_lexicon_weights",
    "segment_morphemes",
]


def get_exchange_columns(df):
    """Return the input columns of each shuffle or broadcast exchange in the plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\) \w*Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("name", CRAWL_QUERIES)
def test_html_is_not_shuffled_or_broadcast(spark, built_dir, monkeypatch, name):
    exchange_columns = []
    original_store = scratch._stored

    def spy_store(df, directory):
        exchange_columns.extend(get_exchange_columns(df))
        return original_store(df, directory)

    expected = as_tuples(named_queries()[name](spark, built_dir))
    monkeypatch.setattr(scratch, "_stored", spy_store)
    with settings(spark, FORCE_SPLIT_CONF):
        actual_df = named_queries()[name](spark, built_dir)
        exchange_columns.extend(get_exchange_columns(actual_df))
        assert_same_rows(actual_df, expected)
    assert exchange_columns
    assert not [columns for columns in exchange_columns if "html" in columns]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_large_input_plan_matches_default_results(spark, built_dir, name):
    expected = as_tuples(named_queries()[name](spark, built_dir))
    with settings(spark, FORCE_SPLIT_CONF):
        assert_same_rows(named_queries()[name](spark, built_dir), expected)


def test_iteration_shuffles_only_rare_words(spark, built_dir, split_everything):
    reviews_df = read_table(spark, built_dir, "labelled_reviews")[
        "line_id", "review_contents"
    ]
    with word_matrix(reviews_df) as matrix:
        words_df = scratch.materialize(
            matrix.entries.groupBy("word").agg(lit(1.0).alias("one"))
        )
        mean = avg(col("review_sum") / col("length")).alias("mean")
        means_df = matrix.pass_through_reviews(words_df, "one", mean)
        assert not [
            columns for columns in get_exchange_columns(means_df) if "length" in columns
        ]
        assert {row["mean"] for row in means_df.collect()} == {1.0}


@pytest.mark.parametrize("name", ["learn_lexicon_weights", "propagate_lexicon_weights"])
def test_iteration_does_not_broadcast_words(spark, built_dir, monkeypatch, name):
    plans = []
    original_store = scratch.RollingCheckpoint.store

    def spy_store(checkpoint, df):
        plans.append(get_physical_plan(df))
        return original_store(checkpoint, df)

    monkeypatch.setattr(scratch.RollingCheckpoint, "store", spy_store)
    named_queries()[name](spark, built_dir)
    iteration_plans = plans[1:]
    assert iteration_plans
    assert not [plan for plan in iteration_plans if "BroadcastExchange" in plan]


def test_exploded_titles_have_no_broadcast_hint(spark, built_dir):
    df = named_queries()["match_unlisted_titles"](spark, built_dir)
    assert (
        "strategy=broadcast" not in df._jdf.queryExecution().optimizedPlan().toString()
    )
