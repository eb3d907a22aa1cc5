"""Test that queries return the same columns, types and rows as their reference SQL."""

from pathlib import Path

import pytest

import reeltide
from reeltide.named_queries import named_queries
from tests.support import assert_same_rows, run_plain_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {p.stem for p in Path(reeltide.__path__[0]).glob("*/sql/*.sql")}
)

# Queries that are sensitive to time boundaries, ties and duplicate keys.
EDGE_CASE_QUERIES = [
    "attribute_namesake_reviews",
    "export_reviews_csv",
    "film_rating_profile",
    "match_unlisted_titles",
    "opening_share_of_voice",
    "point_in_time_features",
    "release_curves",
    "score_sentiment",
]

# Queries that use a different execution plan for large inputs.
SPLITTABLE_QUERIES = [
    "catalog_with_features",
    "feature_audience_correlations",
    "film_keywords",
    "film_rating_profile",
    "match_unlisted_titles",
    "normalize_catalog",
    "opening_share_of_voice",
    "release_period_stats",
    "release_vocabulary_shift",
    "review_edit_history",
    "review_release_periods",
    "reviews_with_catalog",
    "similar_films",
    "title_search_pages",
    "validate_reviews",
]


def assert_matches_plain_sql(spark, name, data_dir):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_plain_sql(name, data_dir)
    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_plain_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", EDGE_CASE_QUERIES)
def test_matches_sql_on_edge_cases(spark, built_dir, name):
    assert_matches_plain_sql(spark, name, built_dir)


@pytest.mark.parametrize("name", SPLITTABLE_QUERIES)
def test_matches_sql_with_hot_keys_split(spark, built_dir, split_everything, name):
    assert_matches_plain_sql(spark, name, built_dir)
