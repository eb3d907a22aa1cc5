"""End-to-end job tests covering file I/O, error reporting and restarts."""

import csv
import json
from itertools import product

import pytest

from reeltide import cli
from reeltide.plans import end_to_end, ingest, stages
from reeltide.plans.stores import ReviewStore
from reeltide.schemas import SchemaError
from reeltide.sources.outputs import write_csv
from reeltide.sources.tables import read_table, table_path
from reeltide.steps.summarising import features_from_csv
from tests.support import as_tuples, assert_same_rows, create_df, run_plain_sql


def read_csv_records(directory):
    records = []
    for part_file in sorted(directory.glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_cli_labels_and_summarises_csv_input(spark, tmp_path, capsys):
    (tmp_path / "reviews.csv").write_text(
        "movie_title,user.name,review_contents,review_rating,review_timestamp\r\n"
        '똠방각하,a,"good,\n""fun""",9,30시간전\r\n똠방각하,b,NA,4,1시간전\r\n가,c,bad,,\r\n',
        "utf-8-sig",
        newline="",
    )
    (tmp_path / "catalog.csv").write_text(
        "등급,영화명,개봉일\n12세,똠방각하,20230301\n", "cp949"
    )
    lexicon = tmp_path / "lexicon.csv"
    lexicon.write_text(
        "token,kind,weight\ngood,valence,2\nbad,valence,-2\nnot,negator,\n"
    )

    inputs = [f"--reviews={tmp_path}/reviews.csv", f"--lexicon={lexicon}"]
    cli.main(["label", *inputs, f"--output={tmp_path}/labelled"])
    assert json.loads(capsys.readouterr().out) == {"written": 3}
    labelled = {
        row["user.name"]: row for row in read_csv_records(tmp_path / "labelled")
    }
    assert [labelled[name]["sentiment"] for name in "abc"] == [
        "긍정적",
        "중립적",
        "부정적",
    ]
    assert labelled["a"]["review_contents"] == 'good,\n"fun"'

    inputs = [f"--reviews={tmp_path}/labelled", f"--catalog={tmp_path}/catalog.csv"]
    cli.main(
        [
            "summarise",
            *inputs,
            f"--output={tmp_path}/features",
            "--crawl-time=2023-03-02",
        ]
    )
    columns = [
        "movie_title",
        "등급",
        "rating_before_release",
        "rating_total",
        "positive_ratio_total",
    ]
    assert [
        [row[name] for name in columns]
        for row in read_csv_records(tmp_path / "features")
    ] == [
        ["가", "", "", "", "-1.0"],
        ["똠방각하", "12세", "9.0", "6.5", "0.5"],
    ]


def test_every_job_has_cli_subcommand():
    for name in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            cli.build_parser().parse_args([name, "--help"])
        assert exc_info.value.code == 0


def test_export_preserves_special_characters_and_overwrites_on_rerun(spark, tmp_path):
    # Synthetic edge cases for CSV quoting, escaping and parsing.
    texts = ['"', '""', 'a"b', "\\", '\\"', "\r", "a\r\nb", "\n", " a ", "#a", ","]
    texts += ["a\0b", "\t", "'", "\N{ZERO WIDTH NO-BREAK SPACE}a", None]
    texts += map("".join, product('a,"\\\r\n ', repeat=3))
    rows = [(text, n, text) for n, text in enumerate(texts)]
    create_df(spark, "first string, n int, last string", rows).write.parquet(
        f"{tmp_path}/table"
    )
    for _ in range(2):
        exported = stages.export(
            spark, table=str(tmp_path / "table"), output=str(tmp_path / "out")
        )
    assert_same_rows(exported.rows, rows)


def test_features_round_trip_through_csv(spark, odd_dir):
    features = as_tuples(run_plain_sql("release_features", odd_dir))
    expected = [[None if value == "" else value for value in row] for row in features]
    assert_same_rows(features_from_csv(spark, odd_dir), expected)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_job_does_not_overwrite_its_input(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/table")
    with pytest.raises(ValueError, match="would replace"):
        stages.export(
            spark, table=f"{tmp_path}/table", output=f"file:{tmp_path}/table/"
        )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 3


def test_cli_runs_upsert_streaming_and_query_jobs(spark, built_dir, tmp_path):
    raw_path = table_path(built_dir, "raw_reviews")
    store = f"{tmp_path}/reviews"
    cli.main(["upsert-reviews", "--loads", raw_path, raw_path, f"--store={store}"])
    expected = run_plain_sql("upsert_recrawled_reviews", built_dir)
    assert_same_rows(ReviewStore(spark, store).read(), expected)

    read_table(spark, built_dir, "labelled_reviews").write.parquet(f"{tmp_path}/inbox")
    cli.main(
        [
            "stream-waves",
            f"--feed={tmp_path}/inbox",
            f"--store={tmp_path}",
            "--min-reviews=2",
        ]
    )
    assert len(list((tmp_path / "waves/loads/applied").glob("0*"))) == 1

    name = "normalize_catalog"
    output = f"{tmp_path}/catalog"
    cli.main(
        ["query", f"--name={name}", f"--data-dir={built_dir}", f"--output={output}"]
    )
    assert_same_rows(spark.read.parquet(output), run_plain_sql(name, built_dir))


def test_schema_error_reports_missing_and_mistyped_columns(spark, built_dir, tmp_path):
    catalog = table_path(built_dir, "film_catalog")
    output = str(tmp_path / "out")
    with pytest.raises(SchemaError, match="review_contents"):
        stages.label(spark, reviews=catalog, lexicon=catalog, output=output)
    with pytest.raises(SchemaError, match="release_date"):
        labelled = table_path(built_dir, "labelled_reviews")
        stages.summarise(spark, reviews=labelled, catalog=labelled, output=output)

    df = read_table(spark, built_dir, "raw_reviews")
    df.withColumn("crawled_at", df["crawled_at"].cast("string")).write.parquet(
        f"{tmp_path}/log"
    )
    with pytest.raises(SchemaError, match="crawled_at is string"):
        ingest.validate(
            spark, reviews=f"{tmp_path}/log", catalog=catalog, quarantine=output
        )


def test_interrupted_run_resumes_and_matches_individual_stages(
    spark, built_dir, tmp_path, monkeypatch
):
    crawl_paths = {
        "catalog_files": table_path(built_dir, "catalog_files"),
        "snapshots": table_path(built_dir, "page_snapshots"),
    }
    lexicon, catalog = (
        table_path(built_dir, n) for n in ("sentiment_lexicon", "film_catalog")
    )
    kwargs = {
        **crawl_paths,
        "lexicon": lexicon,
        "catalog": catalog,
        "output": f"{tmp_path}/run",
    }

    def fail_after_partial_write(*_):
        (tmp_path / "run/labelled").mkdir()
        (tmp_path / "run/labelled/part-0.parquet").write_text("made-up half of a file")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "label", fail_after_partial_write)
        end_to_end.pages_to_features(spark, **kwargs)
    features, report = end_to_end.pages_to_features(spark, **kwargs)
    assert [stage["reused"] for stage in report.values()] == [True, False, False]
    assert report["collected"]["written"] == report["labelled"]["written"] > 0
    with pytest.raises(ValueError, match="other inputs"):
        end_to_end.pages_to_features(spark, **kwargs, country="미국")

    stages.collect(spark, **crawl_paths, output=f"{tmp_path}/1")
    stages.label(
        spark, reviews=f"{tmp_path}/1/reviews", lexicon=lexicon, output=f"{tmp_path}/2"
    )
    result = stages.summarise(
        spark, reviews=f"{tmp_path}/2", catalog=catalog, output=f"{tmp_path}/3"
    )
    assert_same_rows(result.rows, features)
