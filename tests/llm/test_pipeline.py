"""Tests that every pipeline stage affects the final mix. Insults and addresses are synthetic."""

import zlib

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

import corpus_pipeline
from reeltide.llm import stages
from reeltide.sources.scratch import materialize
from reeltide.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_results,
    create_corpus_df,
    collect_results,
    text,
    split_words,
)
from tests.support import create_df

BENCHMARK_QUESTION = text(50, 30)
CLEAN_DOCS = [*((n, text(n)) for n in range(10, 40)), (1, text(1, 200))]
TOXIC_DOC = 2, f"you stupid idiot and moron {text(2, 20)}"
NEAR_DUPLICATE_DOC = 3, text(1, 195)
CONTAMINATED_DOC = 4, f"{text(4)} {BENCHMARK_QUESTION}"
PII_DOC = 5, f"{text(5)} me@mail.example"


def create_data_dir(spark, data_dir, rows):
    source = when(col("doc_id") < 20, "a").when(col("doc_id") < 9000, "b")
    docs_df = create_corpus_df(spark, rows).withColumns(
        {"source": source, "n_chars": F.length("text")}
    )
    tables = {
        "documents": docs_df,
        "labels": create_df(spark, "doc_id bigint, toxic int", []),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        TOXIC_DOC,
        NEAR_DUPLICATE_DOC,
        CONTAMINATED_DOC,
        PII_DOC,
        *EDGE_CASE_ROWS,
    ]
    data_dir = create_data_dir(spark, tmp_path, rows)
    distinct_edge_cases = list(dict.fromkeys(EDGE_CASE_ROWS))
    expected_by_stage = [
        [*CLEAN_DOCS, NEAR_DUPLICATE_DOC, CONTAMINATED_DOC, PII_DOC, *EDGE_CASE_ROWS],
        [*CLEAN_DOCS, CONTAMINATED_DOC, PII_DOC, *distinct_edge_cases],
        [*CLEAN_DOCS, PII_DOC, *distinct_edge_cases],
        [*CLEAN_DOCS, (5, f"{text(5)} [EMAIL]"), *distinct_edge_cases],
    ]
    docs_df = input_df = stages.read_corpus_table(spark, data_dir, "documents")
    for (_, stage), expected_rows in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        lengths = [
            None if content is None else len(content) for _, content in expected_rows
        ]
        assert_results(
            docs_df,
            "doc_id text n_chars",
            [(*row, length) for row, length in zip(expected_rows, lengths)],
        )

    mixed_rows = collect_results(
        stages.mix(spark, docs_df, data_dir), "doc_id", "text", "copy", "source"
    )
    small_source_rows = [
        row for row in expected_by_stage[-1] if row[0] and row[0] < 9000
    ]
    expected_copies = {(*row, copy) for row in small_source_rows for copy in (1, 2, 3)}
    assert {row[:3] for row in mixed_rows if row[3]} == expected_copies
    assert all(split_words(content) for _, content, *_ in mixed_rows)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert_results(
        corpus_pipeline.run(spark, create_data_dir(spark, tmp_path, [])),
        "doc_id copy",
        [],
    )


def test_held_out_labels_are_excluded_from_training(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(stages, "fit_toxicity", lambda docs_df, labels_df: labels_df)
    training_labels = stages.train_toxicity_model(spark, sample_dir).collect()
    assert {zlib.crc32(str(row.doc_id).encode()) % 4 for row in training_labels} == {
        0,
        1,
        3,
    }
