"""Tests for corpus queries on the sample tables against reference SQL and held-out labels."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from reeltide.llm import queries
from reeltide.llm.stages import read_corpus_table
from reeltide.sources.tables import table_path
from tests.support import as_tuples, assert_same_rows, run_plain_sql


@pytest.mark.parametrize("query", [queries.archived_pages, queries.repeated_passages])
def test_query_matches_reference_sql(spark, sample_dir, query):
    documents = pq.read_table(table_path(sample_dir, "documents"))
    result_df = query(spark, sample_dir)
    expected = run_plain_sql(query.__name__, sample_dir, documents=documents)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def compute_f1_score(predictions_df):
    y_pred, y_true = np.array(as_tuples(predictions_df.dropna()), bool).T
    return 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum())


def test_toxicity_f1_on_held_out_labels(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert compute_f1_score(scored_df.select("predicted", "toxic")) >= 0.8


def test_cascade_rejects_documents_labelled_low_quality(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    assert verdicts_df.filter("base_failed and kept").isEmpty()
    assert compute_f1_score(verdicts_df.selectExpr("not kept", "quality = 0")) >= 0.9
