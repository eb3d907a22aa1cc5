"""Tests for substring deduplication against brute force, and for count-min sketch error bounds."""

from collections import Counter
from random import Random

import pytest

from reeltide.llm.count_min import MAX_COUNT, CountMin
from reeltide.llm.frames import pack_with_row_key
from reeltide.llm.substrings import remove_repeated_passages, find_candidate_runs
from tests.llm.corpus import (
    assert_results,
    create_corpus_df,
    generate_words,
    text,
    with_edge_case_rows,
    split_words,
)
from tests.support import as_tuples, create_df


def brute_force_substring_dedup(rows, window_size):
    def extract_windows(content):
        words = split_words(content)
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    counts = Counter(
        window for _, content in rows for window in extract_windows(content)
    )
    for doc_id, content in rows:
        duplicate_starts = [
            start
            for start, window in enumerate(extract_windows(content))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        remaining_words = [
            word
            for position, word in enumerate(split_words(content))
            if position not in removed_positions
        ]
        yield doc_id, len(split_words(content)), len(removed_positions), " ".join(
            remaining_words
        )


@pytest.mark.parametrize(
    "options", [{"window": 35}, {"window": 6, "anchor_words": 6, "cells_per_item": 0.1}]
)
def test_substring_deduplication_matches_brute_force(spark, options):
    rng = Random(1)
    sizes = enumerate([34, 35] * 2)
    overlapping_texts = [
        f"{text(n, n)} {text(size, size)} {text(-n, 3)}" for n, size in sizes
    ]
    rows = with_edge_case_rows(
        [
            *overlapping_texts,
            "\n\t".join(generate_words(35, 35)),
            text(35, 35).upper(),
            "la " * 35,
            "da " * 36,
            f"{text(50, 40)} between {text(50, 40)}",
            *(" ".join(rng.choices("abc", k=60)) for _ in range(8)),
        ]
    )
    result_df = remove_repeated_passages(create_corpus_df(spark, rows), **options)
    expected = brute_force_substring_dedup(rows, options["window"])
    assert_results(result_df, "doc_id n_words n_removed kept_text", expected)


def test_sketch_prunes_nearly_all_unique_windows(spark):
    docs_df = pack_with_row_key(
        create_corpus_df(spark, [(n, text(n, 1034)) for n in range(20)])
    )
    candidates_df = find_candidate_runs(
        docs_df, window=35, anchor_words=12, sketch_depth=2, cells_per_item=16
    )
    assert (
        sum(run.windows for row in candidates_df.collect() for run in row.runs)
        < 0.02 * 20_000
    )


def test_merged_shards_never_underestimate(spark):
    rng = Random(2)
    items = [
        *(rng.randrange(-300, 300) * 2**54 + n % 7 for n in range(3_000)),
        *[5] * 1_000,
    ]
    items_df = create_df(spark, "item bigint", [(item,) for item in items])
    sketch = CountMin(shards=5, depth=3, width=400)
    exact_counts = Counter(items)
    estimates = as_tuples(
        sketch.with_estimates(items_df.distinct(), sketch.partition_sketches(items_df))
    )
    assert len(estimates) == len(exact_counts)
    assert all(
        estimate >= min(exact_counts[item], MAX_COUNT) for item, estimate in estimates
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "two words")]])
def test_input_with_no_full_window(spark, rows):
    result_df = remove_repeated_passages(create_corpus_df(spark, rows))
    assert_results(
        result_df,
        "doc_id n_words n_removed kept_text",
        brute_force_substring_dedup(rows, 35),
    )
