"""Tests for prefix token counts against encoding every prefix with SentencePiece."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence
from sentencepiece import SentencePieceProcessor

from reeltide.llm import tokens
from reeltide.llm.prefix_counts import PrefixCounter
from tests.llm.corpus import assert_results, create_corpus_df, with_edge_case_rows

TEXT_FRAGMENTS = [*"aeinst  \n\r\t\0▁é한😀🜁1", "     ", "inter", "nation", "al"]
TEXT_FRAGMENTS += ["<s>", "<0x0A>", "====", ");"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map(
    "".join
) | st.text(max_size=20)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def counter(library):
    return PrefixCounter(library.serialized_model_proto())


def brute_force_prefix_token_counts(library, content):
    return [len(library.encode(content[:length])) for length in range(len(content) + 1)]


@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=12))
@settings(max_examples=100, deadline=None, database=None)
def test_prefix_token_counts_match_brute_force(library, counter, texts):
    expected = [brute_force_prefix_token_counts(library, content) for content in texts]
    assert counter.count(pa.array(texts)).to_pylist() == expected


def test_total_token_counts_match_sentencepiece(spark, library):
    rows = with_edge_case_rows(["a" * 20_000, " " * 5_000])
    prefix_counts_df = tokens.with_prefix_tokens(create_corpus_df(spark, rows))
    totals_df = prefix_counts_df.withColumn(
        "prefix_tokens", tokens.total_token_count(col("prefix_tokens"))
    )
    expected = [
        (doc_id, len(library.encode(content or ""))) for doc_id, content in rows
    ]
    assert_results(totals_df, "doc_id prefix_tokens", expected)


def test_truncation_and_prefix_lookup_use_stored_counts(spark, library):
    content = "The internationalization of 한국어 🜁 representatives"
    counts = brute_force_prefix_token_counts(library, content)
    prefix_tokens_col = col("prefix_tokens")
    assert counts != sorted(counts)
    limits = explode(sequence(lit(0), lit(60))).alias("limit")
    limits_df = tokens.with_prefix_tokens(
        create_corpus_df(spark, [(1, content)])
    ).select("*", limits)
    limit_col = col("limit")
    truncated_col = tokens.truncate_to_token_budget(
        col("text"), prefix_tokens_col, limit_col
    )
    token_count_col = tokens.prefix_token_count(prefix_tokens_col, limit_col)
    for limit, truncated, token_count in limits_df.select(
        limit_col, truncated_col, token_count_col
    ).collect():
        assert (
            truncated
            == content[
                : max(length for length, count in enumerate(counts) if count <= limit)
            ]
        )
        assert token_count == len(library.encode(content[:limit]))


def test_empty_input(spark):
    assert_results(
        tokens.with_prefix_tokens(create_corpus_df(spark, [])), "prefix_tokens", []
    )
