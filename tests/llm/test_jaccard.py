"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reeltide.llm.chosen_path import (
    ChosenPathConfig,
    _deduplicate_buckets,
    find_clusters,
)
from reeltide.llm.frames import pack_rows
from reeltide.llm.jaccard import (
    BLOCK_BYTES,
    drop_near_duplicates,
    assign_similarity_classes,
)
from reeltide.llm.queries import near_duplicate_classes
from reeltide.llm.shingles import Shingles
from reeltide.session import settings
from reeltide.sources import scratch
from tests.llm.corpus import (
    assert_results,
    create_corpus_df,
    generate_words,
    text,
    with_edge_case_rows,
    split_words,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    get_shuffle_schemas,
    count_shuffled_rows,
)

# These limits force Spark to split buckets, and a large cluster to use a core and several blocks.
SMALL_LIMITS_CONFIG = (
    ChosenPathConfig(brute_force_size=4, task_size=16, recall=0.999),
    2**16,
)


def generate_edited_text(seed, num_edits, rng):
    words = generate_words(seed, 150)
    for position in rng.sample(range(150), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    return with_edge_case_rows(
        [
            *(generate_edited_text(1, n % 5, rng) for n in range(40)),
            *(f"{text(2, 30)} {text(100 + n, 60)}" for n in range(24)),
            *(
                " ".join(generate_words(3, 400)[start : start + 104])
                for start in range(0, 60, 10)
            ),
            *(text(4, length) for length in (104, 84, 67)),
            *("Two words", "two\nWORDS", "two other words"),
        ]
    )


def brute_force_clusters(rows):
    """Return each row's similarity class (a set of row indices) and its link count."""
    tokenized_docs = [split_words((content or "").lower()) for _, content in rows]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    classes = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if tokenized_docs[a] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged_class := classes[a] | classes[b]):
                classes[member] = merged_class
    return classes, link_counts


@pytest.mark.parametrize(
    "sizes", [(ChosenPathConfig(), BLOCK_BYTES), SMALL_LIMITS_CONFIG]
)
def test_classes_and_link_counts_match_brute_force(spark, rows, sizes):
    expected = [
        (doc_id, min(rows[i][0] for i in members), link_count)
        for (doc_id, _), members, link_count in zip(
            rows, *brute_force_clusters(rows), strict=True
        )
    ]
    result_df = assign_similarity_classes(create_corpus_df(spark, rows), *sizes)
    assert_results(result_df, "doc_id class_id n_links", expected)


def test_classes_are_unchanged_with_keep_text_disabled(spark, rows):
    expected = [
        (doc_id, min(rows[i][0] for i in members), link_count)
        for (doc_id, _), members, link_count in zip(
            rows, *brute_force_clusters(rows), strict=True
        )
    ]
    result_df = assign_similarity_classes(
        create_corpus_df(spark, rows), block_bytes=2**16, keep_text=False
    )
    assert "text" not in result_df.columns
    assert_results(result_df, "doc_id class_id n_links", expected)


@pytest.fixture
def stored(spark, monkeypatch):
    """Record the DataFrames written to scratch storage, with automatic broadcast joins disabled."""
    stored_dfs, original_store = [], scratch._stored

    def spy_store(df, directory):
        stored_dfs.append(df)
        return original_store(df, directory)

    monkeypatch.setattr(scratch, "_stored", spy_store)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield stored_dfs


def test_text_is_shuffled_only_for_tiling(spark, tmp_path, stored):
    rows = enumerate(
        [text(1, 104), text(1, 100), text(2), text(2), " ", " ", None, None]
    )
    create_df(spark, "doc_id bigint, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = near_duplicate_classes(spark, str(tmp_path))
    shuffle_schemas = [
        schema for df in (*stored, result_df) for schema in get_shuffle_schemas(df)
    ]
    # Text is shuffled once to look up its tile assignments and once to partition by tile.
    assert sum(":string" in schema for schema in shuffle_schemas) == 2
    assert "text#" not in get_physical_plan(result_df)
    blank_doc_results = [(doc_id, doc_id, 0) for doc_id in range(4, 8)]
    assert_same_rows(
        result_df, [(0, 0, 1), (1, 0, 1), (2, 2, 1), (3, 2, 1), *blank_doc_results]
    )


def test_deduplication_keeps_first_row_per_class(spark, rows):
    rows = [*rows, (None, rows[0][1])]
    expected = [
        rows[i]
        for i, members in enumerate(brute_force_clusters(rows)[0])
        if i == min(members)
    ]
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, rows), block_bytes=2**16
    )
    assert_results(deduplicated_df, "doc_id text", expected)


def test_recall_at_threshold_matches_prediction_after_splits():
    config = ChosenPathConfig()
    depth = 6
    shares_bucket = []
    for seed in range(400):
        samples = Shingles.of(pa.array([text(seed, 104), text(seed, 84)]), 5).samples(
            128
        )
        doc_indices = np.arange(2)
        buckets = np.full(2, seed)
        for _ in range(depth):
            parent_indices, buckets = config.split(buckets, samples[doc_indices])
            doc_indices = doc_indices[parent_indices]
        shares_bucket.append(len(set(buckets)) < len(buckets))
    assert np.mean(shares_bucket) == pytest.approx(1 - config.loss(depth), abs=0.07)


def test_texts_colliding_in_every_repetition_are_compared_once(spark):
    packed_df = pack_rows(
        create_df(spark, "text string", [(text(1),), (text(1),), (text(1).upper(),)])
    )
    packed_df = packed_df.withColumn("digest", col("row.text").cast("binary"))
    assert_same_rows(
        find_clusters(packed_df, ChosenPathConfig()).select("size"), [(2,), (2,)]
    )


def test_exact_deduplication_shuffles_only_duplicate_texts(spark, stored):
    packed_df = pack_rows(
        create_df(spark, "text string", [(text(n % 50),) for n in range(52)])
    )
    packed_df = packed_df.withColumn("digest", col("row.text").cast("binary"))
    assert find_clusters(packed_df, ChosenPathConfig()).isEmpty()
    assert (
        0 < sum(count_shuffled_rows(df) for df in stored if "paths" in df.columns) < 10
    )


def test_only_small_first_level_buckets_are_deduplicated(spark):
    first_level_buckets = {1: "ab", 2: "ba", 3: "ac", 4: "abc", 5: "abc", 6: "d"}
    second_level_buckets = {7: "ab", 8: "ab"}
    members = [
        (depth, bucket, digest.encode())
        for depth, buckets in enumerate([first_level_buckets, second_level_buckets], 1)
        for bucket, digests in buckets.items()
        for digest in digests
    ]
    members = create_df(spark, "depth int, bucket bigint, digest binary", members)
    deduplicated_df = _deduplicate_buckets(
        members, ChosenPathConfig(brute_force_size=2)
    )
    assert {row["bucket"] for row in deduplicated_df.collect()} == {1, 3, 4, 5, 7, 8}


def test_empty_input(spark):
    assert_results(
        assign_similarity_classes(create_corpus_df(spark, [])),
        "doc_id class_id n_links",
        [],
    )


def test_empty_input_with_keep_text_disabled(spark):
    result_df = assign_similarity_classes(create_corpus_df(spark, []), keep_text=False)
    assert_results(result_df, "doc_id class_id n_links", [])
