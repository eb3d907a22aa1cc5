"""Tests for stored tables under duplicate, out-of-order and interrupted loads."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from reeltide.language.lexicon import Lexicon
from reeltide.plans import upkeep
from reeltide.plans.stores import FeatureStore
from reeltide.sources.ledger import Ledger
from reeltide.sources.replay import split_table_into_loads
from reeltide.sources.scratch import create_scratch_folder, short_lived_scratch
from reeltide.sources.store import UpsertTable
from reeltide.sources.tables import read_table
from tests.support import as_tuples, assert_same_rows, create_df


def create_totals_table(spark, path, **options):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return UpsertTable(spark, str(path), sum_by_key, **options)


def create_amounts_df(spark, **values):
    return create_df(spark, "key string, n bigint", values.items())


def test_upsert_is_idempotent_across_snapshots(spark, tmp_path):
    table = create_totals_table(spark, tmp_path, snapshot_every=2)
    for load_id in ["in/a_1", "b", "in/a_1", "c", "d", "b"]:
        table.upsert(load_id, create_amounts_df(spark, x=1))
    reloaded_df = create_totals_table(spark, tmp_path).read()
    assert as_tuples(reloaded_df) == [("x", 4)]
    assert len(reloaded_df.inputFiles()) == 2
    assert len(table.superseded()) == 3
    assert not any(
        old in path for old in table.superseded() for path in reloaded_df.inputFiles()
    )


def test_failed_upsert_is_atomic_and_can_be_retried(spark, tmp_path):
    table = create_totals_table(spark, tmp_path)
    table.upsert("first", create_amounts_df(spark, x=1))
    failing_col = when(col("key") == "y", raise_error("made-up failure")).otherwise(
        col("n")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(
            "second",
            create_amounts_df(spark, x=2, y=3)
            .repartition(2)
            .withColumn("n", failing_col),
        )
    assert as_tuples(table.read()) == [("x", 1)]

    table.upsert("second", create_amounts_df(spark, x=2, y=3))
    assert_same_rows(table.read(), [("x", 3), ("y", 3)])


def test_feature_store_recovers_from_failure_between_writes(
    spark, built_dir, tmp_path, monkeypatch
):
    def create_raw_reviews_df(*rows):
        full_rows = [
            (review_id, title, "good", rating, None, datetime(2023, 3, day))
            for review_id, title, rating, day in rows
        ]
        return create_df(spark, "raw_reviews", full_rows)

    def raise_interrupted(*_):
        raise InterruptedError

    lexicon = Lexicon(read_table(spark, built_dir, "sentiment_lexicon"))
    catalog_df = read_table(spark, built_dir, "film_catalog")
    store = FeatureStore(spark, str(tmp_path), lexicon, catalog_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "post", raise_interrupted)
        store.load(
            "a", create_raw_reviews_df((1, "옛 제목", "2", 1), (2, "가", "6", 5))
        )
    store.load("b", create_raw_reviews_df((1, "가", "10", 2), (2, "가", "0", 4)))

    features_df = store.read().filter("rating_total IS NOT NULL OR entry_id IS NULL")
    assert set(as_tuples(features_df.select("movie_title", "rating_total"))) == {
        ("가", 8.0)
    }


def test_reports_links_with_no_successful_fetch(spark, tmp_path):
    def create_batches_df(*rows):
        full_rows = [
            (n, link, datetime(2023, 3, n), reviews) for n, link, reviews in rows
        ]
        return create_df(spark, "review_batches", full_rows)

    review = ("가", "good", "9", "3시간전")
    loads = {
        "new": create_batches_df(
            (4, "emptied", []), (5, "kept", None), (6, "dead", None)
        ),
        "late": create_batches_df((1, "emptied", [review]), (2, "kept", [review])),
    }
    result_df, report = upkeep.replace_batches(spark, loads=loads, store=str(tmp_path))
    assert as_tuples(result_df) == [(2, 0, "kept", *review)]
    assert report["failed_links"] == 1


def test_multi_file_table_is_split_into_loads_without_copying(
    spark, built_dir, tmp_path
):
    reviews_df = read_table(spark, built_dir, "raw_reviews")
    data_dir = tmp_path / "with space"
    reviews_df.repartition(5).write.parquet(str(data_dir / "raw_reviews.parquet"))
    loads = split_table_into_loads(spark, str(data_dir), "raw_reviews").values()
    assert len(loads) == 3
    assert all(tmp_path.name in path for load in loads for path in load.inputFiles())
    assert_same_rows([row for load in loads for row in as_tuples(load)], reviews_df)


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_short_lived_scratch_removes_only_folders_created_in_context(spark):
    outer_folder = create_scratch_folder(spark)
    with short_lived_scratch():
        scoped_folder = create_scratch_folder(spark)
    folders = [outer_folder, scoped_folder, create_scratch_folder(spark)]
    assert [Path(folder).exists() for folder in folders] == [True, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
