"""Test CSV ingestion against a character-level reference parser. Malformed files are synthetic."""

from collections import Counter
from datetime import datetime
from random import Random

import pytest

from reeltide.plans import ingest, queries, upkeep
from reeltide.schemas import CATALOG_FIELDS, SCRAPED_FIELDS
from reeltide.sources.tables import table_path
from reeltide.steps.collecting import decoded_catalog_records
from reeltide.steps.labelling import review_file_records
from tests import brute_force
from tests.support import (
    as_tuples,
    assert_same_rows,
    run_plain_sql,
    create_standard_table,
    read_table_rows,
    write_tables,
)

CSV_HEADER = ",".join(SCRAPED_FIELDS)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


def test_catalog_records(spark, odd_dir):
    expected = brute_force.read_catalog_records(odd_dir)
    assert_same_rows(queries.ingest_catalog_files(spark, odd_dir), expected)
    decoded_df = decoded_catalog_records(spark, odd_dir)
    assert_same_rows(decoded_df.select("file_id", *CATALOG_FIELDS), expected)


def test_review_records(spark, odd_dir):
    expected = brute_force.read_review_records(odd_dir)
    assert_same_rows(queries.ingest_review_files(spark, odd_dir), expected)
    records_df = review_file_records(spark, odd_dir)
    assert_same_rows(records_df.select("file_id", *SCRAPED_FIELDS), expected)


def test_parses_fuzzed_quotes_and_line_breaks(spark, tmp_path):
    rng = Random(8)
    fragments = ["가", "NA", ",", ",", ",", '"', '""', "\\", "\r", "\n", "\r\n"]
    bodies = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)
    ]
    files = [
        (n, "jumble.csv", f"{CSV_HEADER}\n{body}".encode())
        for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, review_files=files)
    records_df = review_file_records(spark, data_dir).select("file_id", *SCRAPED_FIELDS)
    assert_same_rows(records_df, brute_force.read_review_records(data_dir))


def test_catalog_ingestion_detects_encodings(spark, inbox, tmp_path):
    encodings = ["utf-8", "utf-8-sig", "utf-16", "cp949"]
    for encoding in encodings:
        (inbox / encoding).write_bytes(
            '관객수,영화명\r\n"1,200",똠방각하\r\n'.encode(encoding)
        )
    (inbox / "broken").write_bytes(b"\xff\xff")

    output = tmp_path / "out"
    accepted_df, report = ingest.ingest_catalogs(
        spark, files=str(inbox), output=str(output)
    )
    assert_same_rows(
        accepted_df.select("movie_title", "audience_3weeks"), [("똠방각하", 1200)] * 4
    )
    assert report == {"accepted": 4, "rejected": {"undecodable": 1}}
    encodings_df = spark.read.parquet(str(output / "files")).select(
        "file_name", "encoding"
    )
    assert_same_rows(
        encodings_df, [*zip(encodings, encodings, strict=True), ("broken", None)]
    )


def test_rejects_are_quarantined_with_their_reason(spark, inbox, tmp_path):
    long_text = 'say ""hi"",\n' * 50_000
    (inbox / "mixed").write_text(
        f'{CSV_HEADER}\n가,"{long_text}",1,\nshort,record\n', "utf-8"
    )
    (inbox / "empty").write_text("\n")
    (inbox / "headless").write_text("a,b,c,d\n1,2,3,4\n")
    (inbox / "bare").write_text(CSV_HEADER)

    accepted_df, _ = ingest.ingest_reviews(
        spark, files=str(inbox), output=str(tmp_path / "out")
    )
    assert as_tuples(accepted_df.select("review_contents")) == [
        (long_text.replace('""', '"'),)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/rejected")).drop("file_id"),
        [
            ("mixed", 2, "field_count", "short,record"),
            ("empty", None, "empty", None),
            ("headless", None, "missing_column", None),
            ("bare", None, "no_records", None),
        ],
    )


def test_merged_catalog(spark, odd_dir):
    updates = [
        (*row[1:], row[0]) for row in brute_force.read_latest_catalog_records(odd_dir)
    ]
    updated_titles = {row[0] for row in updates}
    existing = [
        (*list(row.values())[1:], None)
        for row in read_table_rows(odd_dir, "film_catalog")
    ]
    expected = updates + [row for row in existing if row[0] not in updated_titles]
    assert_same_rows(queries.merge_catalog_deliveries(spark, odd_dir), expected)


def test_catalog_merge_ignores_replayed_and_stale_files(spark, tmp_path):
    catalog = [
        (n, title, "20230101", "드라마", None, 1, 1) for n, title in enumerate("가나")
    ]
    newer = (
        1,
        "b.csv",
        datetime(2023, 2, 1),
        "영화명,스크린수\n가,5\n가,5\n다,6\n".encode(),
    )
    older = (2, "a.csv", datetime(2023, 1, 1), "영화명,스크린수\n가,9\n".encode())

    def merge(name, files):
        data_dir = write_tables(
            tmp_path / name, film_catalog=catalog, catalog_files=files
        )
        return upkeep.merge_catalog(
            spark,
            catalog=table_path(data_dir, "film_catalog"),
            files=table_path(data_dir, "catalog_files"),
            store=str(tmp_path / "store"),
        )

    assert merge("first", [newer]).report["titles"] == {
        "added": 1,
        "kept": 1,
        "replaced": 1,
    }
    merged_df, report = merge("second", [newer, older])
    assert report["titles"] == {"kept": 3}
    assert Counter(as_tuples(merged_df.select("movie_title", "genre", "screens"))) == {
        ("가", None, 5): 2,
        ("나", "드라마", 1): 1,
        ("다", None, 6): 1,
    }


def test_features_from_exports(spark, odd_dir):
    crawl_time = datetime(2023, 11, 25, 16)
    raw_reviews = [
        (n, *row[1:], crawl_time)
        for n, row in enumerate(brute_force.read_review_records(odd_dir))
    ]
    entries = enumerate(brute_force.read_latest_catalog_records(odd_dir))
    expected = run_plain_sql(
        "refresh_release_features",
        odd_dir,
        raw_reviews=create_standard_table("raw_reviews", raw_reviews),
        film_catalog=create_standard_table(
            "film_catalog", [(n, *row[1:]) for n, row in entries]
        ),
    )
    features_df = queries.csv_exports_to_features(spark, odd_dir)
    assert_same_rows(features_df, expected.drop_columns("entry_id"))
