"""Tests for streaming jobs that fail before a batch commit, restart and then receive late data."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reeltide.sources.store import LoadLog
from reeltide.sources.tables import table_path
from reeltide.streaming import pages, reviews
from reeltide.streaming.feed import ParquetFileSource
from tests.support import as_tuples, assert_same_rows, create_standard_table


class FailingFileSource(ParquetFileSource):
    """File source that fails after a micro-batch is written but before Spark commits it."""

    def run(self, stream, store, batch_handler):
        def handle_then_fail(load_id, batch_df):
            batch_handler(load_id, batch_df)
            raise InterruptedError("made-up failure")

        super().run(stream, store, handle_then_fail)


@pytest.fixture
def restarted(spark, tmp_path):
    def run_with_restart(job, table, first_batch, second_batch, **options):
        input_dir = tmp_path / "inbox"
        store_path = str(tmp_path / "store")
        input_dir.mkdir()
        pq.write_table(
            create_standard_table(table, first_batch), input_dir / "1.parquet"
        )
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job(
                spark,
                feed=FailingFileSource(str(input_dir)),
                store=store_path,
                **options,
            )
        pq.write_table(
            create_standard_table(table, second_batch), input_dir / "2.parquet"
        )
        return job(
            spark, feed=ParquetFileSource(str(input_dir)), store=store_path, **options
        )

    return run_with_restart


def make_raw_review(review_id, day, text="good", rating="8"):
    return review_id, "가", text, rating, "2023-03-01", datetime(2023, 3, day)


def make_labelled_review(line_id, review_time):
    return line_id, "나", "", "6", review_time, "긍정적"


def test_label_stream_deduplicates_crawl_records(restarted, built_dir):
    first_batch = [make_raw_review(1, 2), make_raw_review(1, 2)]
    second_batch = [make_raw_review(1, 2), make_raw_review(1, 3, "bad")]
    lexicon_path = table_path(built_dir, "sentiment_lexicon")
    stored_df = restarted(
        reviews.label_stream,
        "raw_reviews",
        first_batch,
        second_batch,
        lexicon=lexicon_path,
    )
    assert_same_rows(
        stored_df, [(*first_batch[0], "긍정적"), (*second_batch[1], "부정적")]
    )


def test_feature_stream_does_not_double_count_replayed_batch(restarted, built_dir):
    first_batch = [make_labelled_review(1, "2023-03-01")]
    second_batch = [make_labelled_review(2, None)]
    catalog_path = table_path(built_dir, "film_catalog")
    features_df = restarted(
        reviews.feature_stream,
        "labelled_reviews",
        first_batch,
        second_batch,
        catalog=catalog_path,
    )
    assert as_tuples(features_df) == [("나", 2, *[1.0] * 4, *[6.0] * 4)]


def test_earlier_crawl_reclassifies_late_review_as_on_time(
    spark, restarted, built_dir, tmp_path
):
    first_batch = [
        make_raw_review(1, 20),
        make_raw_review(2, 20),
        make_raw_review(3, 5),
    ]
    second_batch = [make_raw_review(1, 8), make_raw_review(3, 4, "bad")]
    lexicon_path = table_path(built_dir, "sentiment_lexicon")
    daily_df = restarted(
        reviews.daily_sentiment_stream,
        "raw_reviews",
        first_batch,
        second_batch,
        lexicon=lexicon_path,
    )
    assert as_tuples(daily_df) == [("가", date(2023, 3, 1), 2, 1, 1, 8.0)]
    late_df = reviews.get_late_reviews_table(spark, str(tmp_path / "store")).read()
    assert as_tuples(late_df.select("review_id", "review_contents")) == [(2, "good")]


def test_retracted_large_rating_does_not_affect_mean(restarted, built_dir):
    first_batch = [
        make_raw_review(1, 3, rating="7"),
        make_raw_review(2, 3, rating="9" * 20),
    ]
    second_batch = [make_raw_review(2, 2, rating="9")]
    lexicon_path = table_path(built_dir, "sentiment_lexicon")
    daily_df = restarted(
        reviews.daily_sentiment_stream,
        "raw_reviews",
        first_batch,
        second_batch,
        lexicon=lexicon_path,
    )
    assert as_tuples(daily_df.select("reviews", "mean_rating")) == [(2, 8.0)]


def test_page_reviews_and_failed_fetches_survive_a_restart(spark, restarted, tmp_path):
    def make_snapshot(day, text, status=200):
        html = f"<dt>국가</dt><dd>한국</dd><li id=c1><p class=desc_txt>{text}"
        return day, "url", None, status, html, datetime(2023, 3, day)

    first_batch = [make_snapshot(2, "new"), make_snapshot(3, "lost", 500)]
    second_batch = [make_snapshot(1, "old")]
    stored_df = restarted(
        pages.page_review_stream, "page_snapshots", first_batch, second_batch
    )
    seen_range = datetime(2023, 3, 1), datetime(2023, 3, 2)
    assert as_tuples(stored_df["review_contents", "first_seen", "last_seen"]) == [
        ("new", *seen_range)
    ]
    failed_df = LoadLog(spark, f"{tmp_path}/store/failed_fetches").read()
    assert as_tuples(failed_df.select("snapshot_id", "outcome")) == [(3, "http_error")]


def test_late_review_merges_two_session_windows(restarted):
    first_batch = [
        make_labelled_review(1, "2023-03-01 01:00"),
        make_labelled_review(2, "2023-03-01 13:00"),
    ]
    second_batch = [
        make_labelled_review(3, "2023-03-01 07:00"),
        make_labelled_review(4, "2023-03-01 19:00:01"),
    ]
    sessions_df = restarted(
        reviews.wave_stream, "labelled_reviews", first_batch, second_batch
    )
    session_range = datetime(2023, 3, 1, 1), datetime(2023, 3, 1, 13)
    assert as_tuples(sessions_df) == [("나", *session_range, 3, 6.0, 1.0)]


def test_fetch_health_state_survives_a_restart(restarted):
    def make_snapshot(snapshot_id, status):
        return snapshot_id, "url", None, status, "", datetime(2023, 3, 1, 12)

    first_batch = [make_snapshot(1, 500), make_snapshot(2, None)]
    second_batch = [make_snapshot(n, 200) for n in (3, 4, 5)]
    health_df = restarted(
        pages.fetch_health_stream, "page_snapshots", first_batch, second_batch
    )
    assert as_tuples(health_df.drop("window_start")) == [("film", 5, 1, 1, 0, True)] * 4


def test_fetch_delay_uses_earliest_fetch_even_if_it_arrives_late(restarted):
    link = "https://films.example/moviedb/grade?movieId=1"
    result_html = "<li class=tit_item><a class=link_tit href='/moviedb/main?movieId=1'>"
    search_snapshot = (
        1,
        "search",
        "가",
        200,
        f"<ul class=list_searchresult>{result_html}",
        datetime(2023, 3, 1),
    )
    first_batch = [search_snapshot, (2, link, None, 200, "", datetime(2023, 3, 2))]
    second_batch = [(3, link, None, 200, "", datetime(2023, 3, 1, 23, 0, 0, 900_000))]
    delays_df = restarted(
        pages.fetch_delay_stream, "page_snapshots", first_batch, second_batch
    )
    assert as_tuples(delays_df) == [
        (1, link, search_snapshot[-1], second_batch[0][-1], 23 * 3600)
    ]
