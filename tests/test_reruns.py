"""Test that incremental reruns on a store detect changes and process only the affected data."""

from datetime import datetime

import pyarrow.parquet as pq

from reeltide.language import edits
from reeltide.markers import NEGATIVE, NEUTRAL, POSITIVE
from reeltide.plans import end_to_end, upkeep
from reeltide.plans.stores import UnkeyedReviewStore
from reeltide.sources.ledger import Ledger, open_changelog_table
from reeltide.sources.tables import table_path
from tests.support import (
    as_tuples,
    assert_same_rows,
    create_df,
    create_standard_table,
    write_tables,
)

LEXICON = [("good", "valence", 2.0), ("bad", "valence", -2.0)]


def march_datetime(day):
    return datetime(2023, 3, day)


def make_raw_review(review_id, text="good", rating="8", day=1):
    return review_id, "가", text, rating, "2023-03-01", march_datetime(day)


def test_relabel_adds_new_reviews_and_rescores_only_affected_texts(
    spark, tmp_path, monkeypatch
):
    rescored, store = [], str(tmp_path / "store")

    def spy_rescore(df, lexicon):
        rescored.append(
            sorted(text for (text,) in as_tuples(df.select("review_contents")))
        )
        return edits.rescore(df, lexicon)

    def run_relabel(name, texts, deleted_token):
        data_dir = write_tables(
            tmp_path / name,
            raw_reviews=[make_raw_review(n, text) for n, text in enumerate(texts)],
            sentiment_lexicon=LEXICON,
            lexicon_edits=[(1, deleted_token, None, None, march_datetime(1))],
        )
        tables = dict(
            reviews="raw_reviews", lexicon="sentiment_lexicon", edits="lexicon_edits"
        )
        paths = {
            option: table_path(data_dir, table) for option, table in tables.items()
        }
        return upkeep.relabel(spark, **paths, store=store).rows.select(
            "review_id", "sentiment"
        )

    monkeypatch.setattr(upkeep, "rescore", spy_rescore)
    assert_same_rows(
        run_relabel("first", ["good", "goodish"], deleted_token="good"), [(0, NEUTRAL)]
    )
    changed_df = run_relabel(
        "second", ["good", "goodish", "so BAD"], deleted_token="bad"
    )
    assert_same_rows(changed_df, [(0, POSITIVE), (2, NEUTRAL)])
    assert rescored == [["good"], ["good", "so BAD"]]
    stored_df = (
        upkeep.open_label_table(spark, store).read().select("review_id", "sentiment")
    )
    assert_same_rows(stored_df, [(0, POSITIVE), (1, NEUTRAL), (2, NEUTRAL)])
    assert_same_rows(spark.read.parquet(f"{store}/lexicon-2"), LEXICON[:1])
    old_labels_df = spark.read.parquet(f"{store}/changes-2").select(
        "review_id", "old_sentiment"
    )
    assert_same_rows(old_labels_df, [(0, NEUTRAL), (2, NEGATIVE)])


def test_ingests_new_files_in_previously_loaded_directory(spark, tmp_path):
    input_dir, row_counts = tmp_path / "inbox", []
    input_dir.mkdir()
    for review_id in (1, 2):
        table = create_standard_table("raw_reviews", [make_raw_review(review_id)])
        pq.write_table(table, input_dir / f"{review_id}.parquet")
        loads = upkeep.read_loads(spark, [str(input_dir)])
        result = upkeep.upsert_reviews(spark, loads=loads, store=f"{tmp_path}/store")
        row_counts.append(result.rows.count())
    assert row_counts == [1, 2]
    assert upkeep.read_loads(spark, [str(input_dir)]).keys() == loads.keys()


def test_changed_input_reruns_its_stage_and_downstream_stages(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables")
    tables = {
        "catalog_files": "catalog_files",
        "snapshots": "page_snapshots",
        "lexicon": "sentiment_lexicon",
        "catalog": "film_catalog",
    }
    paths = {option: table_path(data_dir, table) for option, table in tables.items()}

    def run_pipeline(**overrides):
        for option, rows in overrides.items():
            pq.write_table(create_standard_table(tables[option], rows), paths[option])
        rows, report = end_to_end.pages_to_features(
            spark, **paths, output=f"{tmp_path}/run"
        )
        return rows.count(), [stage["reused"] for stage in report.values()]

    assert run_pipeline() == (0, [False, False, False])
    assert run_pipeline() == (0, [True, True, True])
    assert run_pipeline(catalog=[(1, "가", *[None] * 5)]) == (1, [True, True, False])
    assert run_pipeline(lexicon=LEXICON) == (1, [True, False, False])


def test_retracted_large_rating_does_not_affect_average(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables")
    initial_rows = [make_raw_review(1, rating="7"), make_raw_review(2, rating="9" * 20)]
    loads = {
        "first": create_df(spark, "raw_reviews", initial_rows),
        "none": create_df(spark, "raw_reviews", []),
        "fixed": create_df(
            spark, "raw_reviews", [make_raw_review(2, rating="9", day=2)]
        ),
    }
    lexicon, catalog = (
        table_path(data_dir, n) for n in ("sentiment_lexicon", "film_catalog")
    )
    features = upkeep.refresh_features(
        spark, loads=loads, lexicon=lexicon, catalog=catalog, store=f"{tmp_path}/store"
    )
    assert as_tuples(features.rows.select("rating_total")) == [(8.0,)]


def test_small_load_reads_and_compacts_only_affected_partition(
    spark, tmp_path, monkeypatch
):
    files_read, original_changes = [], Ledger._changes

    def spy_changes(ledger, df, stored_df):
        files_read.append([] if stored_df is None else stored_df.inputFiles())
        return original_changes(ledger, df, stored_df)

    monkeypatch.setattr(Ledger, "_changes", spy_changes)
    backfill = [(key, 0) for key in range(0, 40, 5)]
    loads = [backfill, [(25, 1)], [(25, 2)], [(25, 3)], [(25, 2), (20, 1)]]
    for load_id, rows in enumerate(loads):
        ledger = Ledger(
            spark, f"{tmp_path}/ledger", "key", "version", True, 10, most_parts=2
        )
        ledger.record(str(load_id), create_df(spark, "key bigint, version int", rows))
    assert [len(files) for files in files_read] == [0, 1, 2, 3, 2]
    assert all("key_range=2" in path for files in files_read for path in files)
    assert [path.name for path in tmp_path.glob("ledger/compactions/*/key*")] == [
        "key_range=2"
    ]

    changelog_table = open_changelog_table(spark, f"{tmp_path}/counted")
    ledger.post(changelog_table, lambda changes: changes)
    expected_versions = dict.fromkeys(range(0, 40, 5), 0) | {25: 3, 20: 1}
    assert_same_rows(changelog_table.read().drop("sign"), expected_versions.items())


def test_deduplicates_unkeyed_reviews_across_replayed_and_out_of_order_batches(
    spark, tmp_path
):
    duplicate = ("가", "good", "9")
    empty_review = ("가", None, None)
    first = (
        1,
        "u",
        march_datetime(2),
        [(*duplicate, "24시간전"), None, (*empty_review, "48시간전")],
    )
    second = (
        2,
        "u",
        march_datetime(4),
        [
            (*duplicate, "어제"),
            (None, *duplicate[1:], "2023-02-27"),
            (*empty_review, "1시간전"),
        ],
    )
    failed = 3, "u", march_datetime(5), None
    store = UnkeyedReviewStore(spark, str(tmp_path))
    loads = [
        ("b", [second]),
        ("a", [first, failed]),
        ("b", [second]),
        ("again", [first]),
    ]
    for load_id, batches in loads:
        store.load(load_id, create_df(spark, "review_batches", batches))
    expected = [
        (
            "u",
            "good",
            "9",
            1,
            None,
            datetime(2023, 2, 27),
            2,
            march_datetime(2),
            march_datetime(4),
        ),
        ("u", "good", "9", 2, "가", None, 1, march_datetime(4), march_datetime(4)),
        (
            "u",
            None,
            None,
            1,
            "가",
            datetime(2023, 2, 28),
            2,
            march_datetime(2),
            march_datetime(4),
        ),
    ]
    assert_same_rows(store.read(), expected)
