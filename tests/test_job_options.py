"""Test job CLI options and the output of skipped, rejected and quarantined records."""

import json
from datetime import datetime

import pytest

from reeltide import cli
from reeltide.markers import POSITIVE
from reeltide.plans import stages
from reeltide.sources.inputs import read_csv
from reeltide.sources.tables import table_path
from tests.support import as_tuples, assert_same_rows, get_physical_plan, write_tables

SEEN_AT = datetime(2023, 3, 1)


@pytest.fixture
def command(spark, capsys):
    def run(job, *flags, **options):
        cli.main(
            [job, *flags, *(f"--{k.replace('_', '-')}={v}" for k, v in options.items())]
        )
        return json.loads(capsys.readouterr().out)

    return run


@pytest.fixture
def lexicon(tmp_path):
    (tmp_path / "lexicon.csv").write_text(
        "token,kind,weight\n최고,valence,3\n", "utf-8"
    )
    return str(tmp_path / "lexicon.csv")


def test_collect_with_custom_origin(spark, command, tmp_path):
    hit_template = "<li class=tit_item><a class=link_tit href='/moviedb/main?movieId={0}'>{0}</a></li>"
    search_html = "<ul class=list_searchresult>" + "".join(
        map(hit_template.format, "abc")
    )
    url_template = "http://b.test/moviedb/grade?movieId={}"
    film_template = "<dt>국가</dt><dd>{}</dd><li id=1>"
    snapshots = [
        (1, "search", "a", 200, search_html, SEEN_AT),
        (2, url_template.format("a"), None, 200, film_template.format("한국"), SEEN_AT),
        (3, url_template.format("b"), None, 200, film_template.format("미국"), SEEN_AT),
        (4, url_template.format("c"), None, 503, "", SEEN_AT),
    ]
    catalog_files = [(1, "titles.csv", SEEN_AT, "영화명\na\nb\nc\n".encode())]
    data_dir = write_tables(
        tmp_path, page_snapshots=snapshots, catalog_files=catalog_files
    )
    report = command(
        "collect",
        catalog_files=table_path(data_dir, "catalog_files"),
        snapshots=table_path(data_dir, "page_snapshots"),
        output=tmp_path / "out",
        origin="http://b.test",
    )
    assert report["written"] == 1
    skipped_df = spark.read.parquet(f"{tmp_path}/out/skipped_pages").select(
        "url", "reason"
    )
    reasons = [("b", "other_country"), ("c", "http_error"), ("c", "no_film_page")]
    assert_same_rows(
        skipped_df, [(url_template.format(title), reason) for title, reason in reasons]
    )


def test_label_by_stem(spark, command, lexicon, tmp_path):
    texts = [f"{stem} {stem}에서" for stem in "영화 배우 음악 감독 장면".split()]
    (tmp_path / "in.csv").write_text(
        "\n".join(["review_contents", *texts, "최고에서"]), "utf-8"
    )
    output = f"{tmp_path}/out"
    command(
        "label",
        "--by-stem",
        reviews=tmp_path / "in.csv",
        lexicon=lexicon,
        output=output,
    )
    assert dict(as_tuples(read_csv(spark, output, {})))["최고에서"] == POSITIVE


def test_label_does_not_recompute_scores(spark, built_dir, lexicon, tmp_path):
    reviews_path = table_path(built_dir, "raw_reviews")
    result = stages.label(
        spark, reviews=reviews_path, lexicon=lexicon, output=f"{tmp_path}/out"
    )
    assert "regexp_extract_all" not in get_physical_plan(result.rows)


def test_custom_encodings_and_missing_values(spark, command, lexicon, tmp_path):
    flags = "--encodings", "ascii", "johab", "--missing-values", "없음"
    (tmp_path / "in.csv").write_text(
        "영화명,review_contents\nNA,없음\n없음,최고\n", "johab"
    )
    command(
        "ingest-catalogs", *flags, files=tmp_path / "in.csv", output=tmp_path / "titles"
    )
    titles_df = spark.read.parquet(f"{tmp_path}/titles/accepted").select("movie_title")
    assert_same_rows(titles_df, [("NA",), (None,)])

    command(
        "label",
        *flags,
        reviews=tmp_path / "in.csv",
        lexicon=lexicon,
        output=tmp_path / "out",
    )
    labelled_df = spark.read.csv(f"{tmp_path}/out", header=True).drop("sentiment")
    assert_same_rows(labelled_df, [("NA", None), (None, "최고")])


def test_summarise_quarantines_malformed_catalog_records(
    spark, command, built_dir, tmp_path
):
    (tmp_path / "catalog.csv").write_text("영화명,개봉일\n가,20230301\n나\n", "utf-8")
    reviews = table_path(built_dir, "labelled_reviews")
    output = tmp_path / "out"
    report = command(
        "summarise", reviews=reviews, catalog=tmp_path / "catalog.csv", output=output
    )
    assert report["rejected_titles"] == 1
    rejected_df = spark.read.parquet(f"{output}-rejected").select("reason", "record")
    assert as_tuples(rejected_df) == [("field_count", "나")]


def test_validate_quarantines_invalid_rows_unmodified(spark, command, tmp_path):
    raw_reviews = [
        (1, "가", "good", "9", "3시간전", SEEN_AT),
        (2, "가", " bad ", "11", None, SEEN_AT),
    ]
    data_dir = write_tables(
        tmp_path, raw_reviews=raw_reviews, film_catalog=[(1, "가", *[None] * 5)]
    )
    reviews, catalog = (
        table_path(data_dir, name) for name in ("raw_reviews", "film_catalog")
    )
    report = command(
        "validate", reviews=reviews, catalog=catalog, quarantine=tmp_path / "bad"
    )
    assert report == {"defects": {"no_time": 1, "rating_range": 1}}
    quarantined = as_tuples(spark.read.parquet(f"{tmp_path}/bad"))
    assert quarantined == [(*raw_reviews[1], 1, ["rating_range", "no_time"])]
