"""Tests for the generic operators, focusing on their execution plans for large inputs."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from reeltide.operators import running
from reeltide.operators.components import connected_components
from reeltide.operators.frequent import find_frequent_values
from reeltide.operators.joins import lookup_join
from reeltide.operators.picking import top_n_per_key
from reeltide.operators.similarity import find_similar_pairs
from reeltide.operators.thinning import split_by_bloom_filter
from reeltide.session import settings
from tests.support import as_tuples, assert_same_rows, create_df, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    rows = [(key, n) for n, key in enumerate(["hot"] * 40 + [None] * 20 + list("abcd"))]
    return create_df(spark, "key string, n bigint", rows).coalesce(1)


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), ("z", 4), *[(key, 3) for key in ["a", None] * 30]]
    rows += [("b", n) for n in range(30)]
    return create_df(spark, "key string, value int", rows).coalesce(1)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, lookup, split_everything, how):
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salts_hot_keys_beyond_broadcast_limit(
    skewed, lookup, split_everything, monkeypatch
):
    monkeypatch.setattr("reeltide.operators.joins._MOST_BROADCAST_KEYS", 1)
    joined_df = lookup_join(skewed, lookup, ["key"], "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup, "key", "left"))


def test_hot_keys_on_either_side_span_partitions(
    spark, skewed, lookup, split_everything
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = lookup_join(skewed, lookup, ["key"])
        key_partitions = as_tuples(joined_df.select("key", spark_partition_id()))
    for hot_key in ("hot", "b"):
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            == 3
        )


def test_small_lookup_is_broadcast(skewed, lookup):
    plan = get_physical_plan(lookup_join(skewed, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "_row_part" not in plan


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    candidates_df, rejected_df = split_by_bloom_filter(
        spark.range(50_000), spark.range(0, 50_000, 10), ["id"]
    )
    candidate_ids = {row_id for (row_id,) in as_tuples(candidates_df)}
    assert set(range(0, 50_000, 10)) <= candidate_ids
    assert 50_000 - rejected_df.count() == len(candidate_ids) < 5_050


def test_top_n_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(
        top_n_per_key(skewed.repartition(8, "n"), ["key"], ["n"], 2)
    )
    pre_shuffle_plan = plan[plan.index("Exchange hashpartitioning(key") :]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates(spark, sliced):
    rng = Random(1)
    keys = ["hot"] * 50 + list("abbz")
    rows = [(key, n, rng.choice([None, *range(9)])) for n, key in enumerate(keys)]
    expected = []
    for key, n, value in rows:
        preceding = [v for k, m, v in rows if k == key and m < n and v is not None]
        following = [v for k, m, v in rows if k == key and m > n and v is not None]
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append((key, n, value, sum(preceding), sum(following), *extremes))

    agg_funcs = [
        running.sum_before,
        running.sum_after,
        running.max_before,
        running.min_after,
    ]
    aggregates = {func.__name__: func(col("value")) for func in agg_funcs}
    df = create_df(spark, "key string, n int, value int", rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            running.with_running_aggregates(df, ["key"], ["n"], aggregates, sliced),
            expected,
        )


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(199, n) for n in range(100, 130)],
        (500, 500),
    ]
    expected = [
        *[(n, 0) for n in chain],
        *[(n, 100) for n in (*range(100, 130), 199)],
        (500, 500),
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges * 2)), expected
    )


def test_similar_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("reeltide.operators.similarity._BLOCK_SIZE", 5)
    rng = np.random.default_rng(3)
    vectors = rng.random((60, 80)) ** 3 * (
        rng.random((60, 80)) < np.linspace(0.01, 0.3, 80)
    )
    vectors[:3], vectors[3], vectors[4] = 1.0, 0.0, vectors[5]
    entries = [
        (item, feature, weight) for (item, feature), weight in np.ndenumerate(vectors)
    ]
    normalized = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30
    )
    cosines = [
        (a, b, float(normalized[a] @ normalized[b]))
        for a, b in combinations(range(60), 2)
    ]

    actual_df = find_similar_pairs(
        create_df(spark, "item int, feature int, weight double", entries), 0.3
    )
    assert_same_rows(actual_df, [pair for pair in cosines if pair[2] >= 0.3])


@pytest.mark.parametrize("shared_features", [1, 60])
def test_pruning_preserves_recall_with_uniform_weights(spark, shared_features):
    entries = [
        (item, f"{prefix} {n}", 1.0)
        for item in range(40)
        for prefix in (f"pair {item // 2}", f"item {item}")
        for n in range(shared_features)
    ]
    df = create_df(spark, "item int, feature string, weight double", entries)
    actual_df = find_similar_pairs(df, 0.2, recall=0.9, probes=5)
    assert_same_rows(actual_df, [(item, item + 1, 0.5) for item in range(0, 40, 2)])


def test_frequent_value_counts_are_within_error_bounds(spark):
    values = [str(n) for n in np.random.default_rng(4).zipf(1.3, 30_000)]
    df = create_df(spark, "value string", [(value,) for value in [*values, None]])
    estimated = dict(as_tuples(find_frequent_values(df, 0.004, 0.001)))
    exact = Counter(values)
    assert {value for value, count in exact.items() if count >= 120} <= estimated.keys()
    assert all(
        exact[value] - 30 <= count <= exact[value] for value, count in estimated.items()
    )
    assert min(exact[value] for value in estimated) >= 90
