"""Tests for source mixing: target sizes, sampling rates and rounding rates to copy counts."""

import math
from random import Random

import numpy as np
import pytest

from reeltide.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    collect_source_names,
    with_word_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_results,
    create_corpus_df,
    collect_results,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df

INPUT_SCHEMA = "doc_id bigint, source string, size bigint"
RESULT_COLUMNS = "doc_id", "source", "size", "source_size", "target", "rate", "copies"
SOURCE_WEIGHTS = {"big": 1, "middle": 5, "tiny": 5, None: 2, "wordless": 1}


@pytest.fixture(scope="module")
def sized(spark):
    rng = Random(4)
    sources = (
        ["big"] * 4_500 + ["middle"] * 2_000 + ["tiny", "unwanted"] * 3 + [None] * 900
    )
    rows = [
        (doc_id, source, int(rng.lognormvariate(5, 1)))
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (-1, "big", None),
        (-2, "wordless", 0),
        (-3, "big", 20_000),
        *[(None, "middle", 50)] * 9,
    ]
    return with_conflicting_columns(
        create_df(spark, INPUT_SCHEMA, [*rows, *edge_case_rows])
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = np.array([10.0, 80, 910, 0])
    weights = np.array([5.0, 2, 1, 5])
    assert compute_capped_targets(sizes, weights, 1000, 3).tolist() == [30, 240, 730, 0]


@pytest.mark.parametrize("length_tilt", [1, 0])
def test_rates_follow_length_tilt_and_copies_meet_targets(sized, length_tilt):
    rows = collect_results(
        mix_sources(sized, SOURCE_WEIGHTS, length_tilt=length_tilt), *RESULT_COLUMNS
    )
    assert len(rows) == sized.count()
    assert all(
        math.floor(rate) <= copies <= math.ceil(rate) <= 3 for *_, rate, copies in rows
    )
    targets = {}
    for source in [*SOURCE_WEIGHTS, "unwanted"]:
        source_rows = np.array(
            [row[2:] for row in rows if row[1] == source and row[2]]
        ).reshape(-1, 5)
        size, source_size, target, rate, copies = source_rows.T
        targets[source] = target.max(initial=0)
        assert np.all(source_size == size.sum())
        assert size @ rate == pytest.approx(targets[source], rel=1e-5)
        assert size @ copies == pytest.approx(targets[source], rel=1e-3)
        is_unclipped = (rate > 1e-20) & (rate < 3)
        duals = np.log(rate[is_unclipped]) / size[is_unclipped] ** length_tilt
        assert np.allclose(duals, duals[:1], rtol=1e-3)
    assert targets["middle"] == pytest.approx(5 * targets["big"])
    assert sum(targets.values()) == pytest.approx(sum(row[2] or 0 for row in rows))


def test_copy_counts_are_independent_of_partitioning(sized):
    baseline_df, repartitioned_df = (
        mix_sources(df, SOURCE_WEIGHTS) for df in (sized, sized.repartition(7))
    )
    assert_same_rows(
        baseline_df.select("doc_id", "copies"),
        repartitioned_df.select("doc_id", "copies"),
    )


def test_word_counts_and_source_sort_order(spark):
    expected = [
        (doc_id, len(split_words(content))) for doc_id, content in EDGE_CASE_ROWS
    ]
    assert_results(
        with_word_counts(create_corpus_df(spark, EDGE_CASE_ROWS)),
        "doc_id size",
        expected,
    )
    names = ["B", "a10", "a2", "ｚ", "😀", None]
    assert (
        collect_source_names(
            create_df(spark, "source string", [(name,) for name in names[::-1] * 2])
        )
        == names
    )


def test_empty_input(spark):
    empty_df = with_conflicting_columns(create_df(spark, INPUT_SCHEMA, []))
    assert collect_results(mix_sources(empty_df, {}), *RESULT_COLUMNS) == []
