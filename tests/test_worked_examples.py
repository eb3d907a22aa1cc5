"""Query tests on small inputs with hand-calculated results, including boundary cases and ties."""

import unicodedata
from datetime import date, datetime
from math import log, sqrt

import pytest

from reeltide.markers import NEGATIVE, NEUTRAL, NO_TEXT, NO_TITLE, POSITIVE
from reeltide.named_queries import named_queries
from tests.support import assert_same_rows, write_tables

QUERIES = named_queries()
LEXICON = [("good", "valence", 2.0), ("bad", "valence", -2.0), ("not", "negator", None)]
GOOD = 0.4588


def march_datetime(day, *time_parts):
    return datetime(2023, 3, day, *time_parts)


def make_labelled_review(title, review_time=None, rating=None, label=None, text=None):
    return (
        title,
        text,
        None if rating is None else str(rating),
        review_time and f"2023-{review_time}",
        label,
    )


def make_catalog_row(
    title, release_date="20230301", genre=None, distributor=None, audience=None
):
    return title, release_date, genre, distributor, None, audience


def make_raw_review(
    review_id, crawled_at, title="a", text="good", rating="8", review_time="2023-02-01"
):
    return review_id, title, text, rating, review_time, crawled_at


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name, expected, reviews=(), films=(), lexicon=LEXICON, **tables
    ):
        data_dir = write_tables(
            tmp_path,
            labelled_reviews=[(n, *row) for n, row in enumerate(reviews)],
            film_catalog=[(n, *row) for n, row in enumerate(films)],
            sentiment_lexicon=lexicon,
            **tables,
        )
        assert_same_rows(QUERIES[query_name](spark, data_dir), expected)

    return assert_query_result


def test_reviews_of_same_title_films_are_attributed_to_nearest_release(check):
    films = [
        make_catalog_row("a", "20230303"),
        make_catalog_row("a"),
        make_catalog_row("a"),
        make_catalog_row("a", "20231201"),
        make_catalog_row("b"),
    ]
    reviews = [
        make_labelled_review("a", "03-02", 4, POSITIVE),
        make_labelled_review("a", "01-01", None, NEUTRAL),
        make_labelled_review("a", "03-02 00:01", 9, NEGATIVE),
        make_labelled_review("a", None, 1),
        make_labelled_review("b", "03-01", 1),
    ]
    expected = [
        ("a", date(2023, 3, 1), 1, 2, 4.0, 0.5),
        ("a", date(2023, 3, 3), 0, 1, 9.0, -1.0),
        ("a", date(2023, 12, 1), 3, 0, None, None),
    ]
    check("attribute_namesake_reviews", expected, reviews, films)


def test_trends_use_rolling_window_of_seven_calendar_days(check):
    reviews = [
        *[make_labelled_review("a", "03-01", 2, POSITIVE)] * 2,
        make_labelled_review("a", "03-07 23:59", 8, NEGATIVE),
        make_labelled_review("a", "03-08"),
        make_labelled_review("a"),
        make_labelled_review(None, "03-08", 1),
    ]
    expected = [
        ("a", date(2023, 3, 1), 2, 2, 2.0, 1.0, 2),
        ("a", date(2023, 3, 7), 1, 3, 4.0, 1 / 3, 3),
        ("a", date(2023, 3, 8), 1, 2, 8.0, -0.5, 4),
    ]
    check("daily_film_trends", expected, reviews)


def test_hype_gap_weights_titles_equally(check):
    reviews = [
        *[make_labelled_review("a", "02-28 23:59", 9)] * 3,
        make_labelled_review("a", "03-01", 10),
        make_labelled_review("a", "03-15", 6),
        make_labelled_review("a", "03-15 00:01", 0),
        make_labelled_review("b", "02-01", 5),
        make_labelled_review("b", "03-02", 4.5),
        make_labelled_review("c", "02-01", 1),
    ]
    films = [
        make_catalog_row("a"),
        make_catalog_row("a", "20230401", distributor="later"),
        make_catalog_row("b"),
        make_catalog_row("c"),
    ]
    check("distributor_hype_gap", [("unknown", 2, 7.0, 6.25, 1)], reviews, films)


def test_correlations_with_tied_ranks(check):
    films = [
        make_catalog_row(title, audience=n)
        for title, n in zip("abcd", (0, 9, 999, -1), strict=True)
    ]
    reviews = [
        make_labelled_review(title, None, n)
        for title, n in zip("abcd", (1, 1, 4, 9), strict=True)
    ]
    periods = "before_release", "one_week_after_release", "two_week_after_release"
    expected = [
        (f"{m}_{p}", 0, None, None)
        for m in ("rating", "positive_ratio")
        for p in periods
    ]
    # Pearson: ratings 1, 1, 4 vs. log audiences 0, 1, 3. Spearman: ranks 1.5, 1.5, 3 vs. 1, 2, 3.
    expected += [("rating_total", 3, 5 / sqrt(28), sqrt(3) / 2)]
    expected += [("positive_ratio_total", 3, None, None)]
    check("feature_audience_correlations", expected, reviews, films)


def test_keywords_exclude_tokens_common_to_all_titles(check):
    texts = [("a", "All z Z y x"), ("b", "all"), ("c", NO_TEXT), (None, "z")]
    expected = [
        ("a", 1, "z", 2, 2 * log(2)),
        ("a", 2, "x", 1, log(2)),
        ("a", 3, "y", 1, log(2)),
    ]
    check(
        "film_keywords",
        expected,
        [make_labelled_review(title, text=text) for title, text in texts],
    )


def test_rating_profile_interpolates_quartiles(check):
    rating_labels = [
        (0, NEGATIVE),
        (2, NEGATIVE),
        (8, POSITIVE),
        (10, POSITIVE),
        (None, NEGATIVE),
    ]
    reviews = [
        *(make_labelled_review("a", None, *pair) for pair in rating_labels),
        make_labelled_review("b", None, 1),
        make_labelled_review("c"),
    ]
    expected = [
        ("a", 4, 1.5, 5.0, 8.5, 0.25, 0.25, 4 / sqrt(17)),
        ("b", 1, *[1.0] * 4, 0.0, None),
    ]
    check("film_rating_profile", expected, reviews)


def test_sentiment_drivers_tie_within_float_tolerance(check):
    weights = {"x": 1.0000000004, "y": 1.0000000006, "z": 1.00000001, "weak": 0.5}
    lexicon = [
        *LEXICON,
        *((token, "valence", weight) for token, weight in weights.items()),
    ]
    reviews = [
        make_labelled_review("a", text=text)
        for text in ("x y z weak", "not good", "bad bad")
    ]
    expected = [
        ("a", "positive", n + 1, token, 1, weights[token])
        for n, token in enumerate("zxy")
    ]
    expected += [
        ("a", "negative", 1, "bad", 2, -4.0),
        ("a", "negative", 2, "good", 1, -1.48),
    ]
    check("film_sentiment_drivers", expected, reviews, lexicon=lexicon)


def test_subtotals_average_by_review_and_by_film(check):
    reviews = [
        *[make_labelled_review("a", None, 8, POSITIVE)] * 3,
        make_labelled_review("b", None, 4),
        make_labelled_review("c", None, 0),
    ]
    a_stats = (1, 3, 8.0, 1.0, 8.0)
    b_stats = (1, 1, 4.0, 0.0, 4.0)
    total_stats = (2, 4, 7.0, 0.75, 6.0)
    expected = [
        *[
            ("genre_year", "drama", 2023, *a_stats),
            ("genre_year", "unknown", 2023, *b_stats),
        ],
        *[("genre", "drama", None, *a_stats), ("genre", "unknown", None, *b_stats)],
        *[("year", None, 2023, *total_stats), ("all", None, None, *total_stats)],
    ]
    films = [
        make_catalog_row("a", genre="drama"),
        make_catalog_row("b"),
        make_catalog_row("c", "미정"),
    ]
    check("genre_year_subtotals", expected, reviews, films)


def test_label_agreement_by_rating_band(check):
    rows = [(7, POSITIVE, "good")] * 2
    rows += [(4, POSITIVE, "bad"), (3.9, POSITIVE, None), (None, "x", "")]
    expected = [
        (POSITIVE, POSITIVE, "high", 2, 0.5),
        (POSITIVE, NEGATIVE, "middle", 1, 0.25),
        (POSITIVE, NEUTRAL, "low", 1, 0.25),
        ("unknown", NEUTRAL, "none", 1, 1.0),
    ]
    check(
        "label_agreement",
        expected,
        [make_labelled_review("a", None, *row) for row in rows],
    )


def test_lexicon_candidates_require_five_films(check):
    reviews = [
        make_labelled_review(title, None, 10, text="neat neat good the")
        for title in "abcde"
    ]
    reviews += [
        make_labelled_review(title, None, 0, text="dull the")
        for title in [*"abcd", None]
    ]
    check("lexicon_candidates", [("neat", 5, 5, 10.0, sqrt(5))], reviews)


def test_coverage_by_writing_system(check):
    texts = ["good bad", "so so!", "영화 good", "ㅋㅋ", NO_TEXT, None]
    expected = [
        ("latin", 2, 5, 2, 1, 2, 0.5),
        ("mixed", 1, 2, 1, 0, 0, 1.0),
        ("hangul", 1, 1, 0, 1, 1, 0.0),
        ("none", 2, 3, 0, 2, 2, 0.0),
    ]
    raw_reviews = [
        make_raw_review(n, march_datetime(1), text=text) for n, text in enumerate(texts)
    ]
    check("lexicon_coverage", expected, raw_reviews=raw_reviews)


def test_unlisted_titles_fuzzy_match_closest_catalog_title(check):
    nfd_title = unicodedata.normalize("NFD", "기 생충")
    reviews = [
        make_labelled_review(title)
        for title in ("cat", "CAT", "CAT", "ct", nfd_title, "act", None)
    ]
    expected = [
        ("CAT", 2, "cat", 0, 1),
        ("ct", 1, "Cut", 1, 2),
        (nfd_title, 1, "기생충", 0, 1),
        ("act", 1, None, None, 0),
    ]
    films = [make_catalog_row(title) for title in ("cat", "cat", "Cut", "기생충")]
    check("match_unlisted_titles", expected, reviews, films)


def test_normalize_catalog_flags_primary_entries_and_computes_cutoffs(check):
    films = [
        make_catalog_row("a", "20230231"),
        make_catalog_row("a"),
        make_catalog_row("a"),
        make_catalog_row(None),
        make_catalog_row("b", "202303"),
    ]
    first_release = date(2023, 3, 1)
    null_dates = (None,) * 3
    valid_dates = first_release, march_datetime(8), march_datetime(15)
    expected = [
        (0, "a", *null_dates, 3, first_release, False),
        (1, "a", *valid_dates, 3, first_release, True),
        (2, "a", *valid_dates, 3, first_release, False),
        (3, None, *valid_dates, None, None, False),
        (4, "b", *null_dates, 1, None, False),
    ]
    check("normalize_catalog", expected, films=films)


def test_share_of_voice_window_bounds_are_inclusive(check):
    films = [
        make_catalog_row("a"),
        make_catalog_row("b", "20230308"),
        make_catalog_row("c", "20230316"),
    ]
    reviews = [
        make_labelled_review("a", "03-01", 10),
        make_labelled_review("unlisted", "03-15", 2),
        make_labelled_review("b", "03-15 00:01", 6),
        make_labelled_review(None, "03-09", 0),
    ]
    expected = [
        ("a", 1, 2, 0.5, 2.0, 1),
        ("b", 1, 2, 0.5, 2.0, 1),
        ("c", 0, 0, None, None, 0),
    ]
    check("opening_share_of_voice", expected, reviews, films)


def test_point_in_time_features_ignore_later_crawls(check):
    raw_reviews = [
        make_raw_review(1, march_datetime(1)),
        make_raw_review(1, march_datetime(8), text="bad", rating="2"),
        make_raw_review(2, march_datetime(1, 0, 1), rating="6"),
        make_raw_review(2, march_datetime(9), title="moved"),
        make_raw_review(1, march_datetime(15, 0, 1), rating="0"),
    ]
    expected = [("a", 0, 1, 8.0, 1.0), ("a", 7, 2, 4.0, 0.0), ("a", 14, 1, 2.0, -1.0)]
    check(
        "point_in_time_features",
        expected,
        films=[make_catalog_row("a")],
        raw_reviews=raw_reviews,
    )


def test_preview_orders_by_link_batch_and_position(check):
    def make_entries(*texts):
        return [text and (text[0], text, None, None) for text in texts]

    batches = [(1, "y", march_datetime(1), make_entries("a1", "b1"))]
    batches += [(2, "x", march_datetime(1), make_entries(None, "a2", "a3"))]
    expected = [("a", 1, "x", "a2"), ("a", 2, "x", "a3"), ("b", 1, "y", "b1")]
    check(
        "preview_reviews",
        [(*row, None, None) for row in expected],
        review_batches=batches,
    )


def test_relabelling_uses_latest_lexicon_edit_per_token(check):
    edits = [
        (9, "good", "valence", -2.0, march_datetime(1)),
        (1, "good", None, None, march_datetime(2)),
        (2, "meh", "valence", 2.0, march_datetime(1)),
        (3, "meh", "valence", -2.0, march_datetime(1)),
        (4, "bad", "valence", -3.0, march_datetime(1)),
    ]
    texts = ["Good", "meh", "bad", "x"]
    raw_reviews = [
        make_raw_review(n, march_datetime(1), text=text) for n, text in enumerate(texts)
    ] * 2
    expected = [
        (0, march_datetime(1), "a", GOOD, 0.0, POSITIVE, NEUTRAL),
        (1, march_datetime(1), "a", 0.0, -GOOD, NEUTRAL, NEGATIVE),
    ]
    check(
        "relabel_after_lexicon_edits",
        expected,
        raw_reviews=raw_reviews,
        lexicon_edits=edits,
    )


def test_release_curves_accumulate_at_midnight_cutoffs(check):
    reviews = [
        make_labelled_review("a", "02-28", 4, POSITIVE),
        make_labelled_review("a", "03-08 00:01", 8),
    ]
    reviews += [make_labelled_review("a", None, 0)]
    expected = [("a", day, 0, None, None) for day in range(-7, -1)]
    expected += [("a", day, 1, 4.0, 1.0) for day in range(-1, 8)]
    expected += [("a", day, 2, 6.0, 0.5) for day in range(8, 29)]
    check(
        "release_curves",
        expected,
        reviews,
        [make_catalog_row("a"), make_catalog_row("a", "20230501")],
    )


def test_period_statistics(check):
    reviews = [
        make_labelled_review("a", "02-28 23:59", 5),
        make_labelled_review("a", "03-01", 4, POSITIVE),
        make_labelled_review("a", "03-08", 8, NEGATIVE),
        make_labelled_review("a", "03-15"),
        make_labelled_review("a", "03-15 00:01", 1),
        make_labelled_review("a", None, 2, POSITIVE),
    ]
    expected = [
        ("a", "before", 1, 1, 0, 0, 5.0, None),
        ("a", "week_1", 2, 2, 1, 1, 6.0, 2.0),
        ("a", "week_2", 1, 0, 0, 0, None, None),
        ("a", "later", 1, 1, 0, 0, 1.0, None),
        ("a", "undated", 1, 1, 1, 0, 2.0, None),
    ]
    check("release_period_stats", expected, reviews, [make_catalog_row("a")] * 2)


def test_vocabulary_shift_counts_reviews_without_text(check):
    reviews = [make_labelled_review("a", "02-28", text="soon soon rare")] * 9 + [
        make_labelled_review("a", "02-28")
    ]
    reviews += [
        make_labelled_review("a", "03-01", text="soon"),
        *[make_labelled_review("a", "03-01")] * 4,
    ]
    reviews += [make_labelled_review("a", text="rare")]
    check(
        "release_vocabulary_shift",
        [("soon", 9, 1, 19.0)],
        reviews,
        [make_catalog_row("a")] * 2,
    )


def test_burst_detection_uses_previous_week_as_baseline(check):
    days = [
        ("03-01", 7, 9),
        ("03-08", 5, 6),
        ("03-09", 4, 0),
        ("04-01", 14, 10),
        ("04-02", 5, 10),
    ]
    reviews = [
        make_labelled_review("a", day, rating)
        for day, count, rating in days
        for _ in range(count)
    ]
    expected = [
        ("a", date(2023, 3, 1), 7, 0, 9.0, None, "volume"),
        ("a", date(2023, 3, 8), 5, 7, 6.0, 9.0, "bombing"),
        ("a", date(2023, 4, 1), 14, 0, 10.0, 93 / 16, "boosting"),
    ]
    check("review_burst_days", expected, reviews)


def test_reverted_edit_creates_new_version(check):
    raw_reviews = [make_raw_review(1, march_datetime(1))] * 2 + [
        make_raw_review(1, march_datetime(2), title="renamed")
    ]
    raw_reviews += [
        make_raw_review(1, march_datetime(3), rating=None),
        make_raw_review(1, march_datetime(4)),
    ]
    expected = [
        (1, 1, "good", "8", march_datetime(1), march_datetime(3), 2),
        (1, 2, "good", None, march_datetime(3), march_datetime(4), 1),
        (1, 3, "good", "8", march_datetime(4), None, 1),
    ]
    check("review_edit_history", expected, raw_reviews=raw_reviews)


def test_reviews_join_all_catalog_rows_with_matching_title(check):
    reviews = [
        make_labelled_review("a", "02-28 23:59"),
        make_labelled_review("b", "03-08"),
        make_labelled_review("b", "03-08 00:01"),
    ]
    reviews += [make_labelled_review("c")]
    expected = [
        (0, 0, "a", -1, True, True, True),
        (0, 1, "a", *[None] * 4),
        (1, 2, "b", 7, False, True, True),
        (2, 2, "b", 7, False, False, True),
        (3, None, "c", *[None] * 4),
    ]
    check(
        "review_release_periods",
        expected,
        reviews,
        [make_catalog_row("a"), make_catalog_row("a", None), make_catalog_row("b")],
    )


def test_vocabulary_counts_occurrences_rows_and_films(check):
    texts = [("a", "Good good 12 !"), ("a", "good"), (None, "good영화"), ("b", NO_TEXT)]
    raw_reviews = [
        make_raw_review(n, march_datetime(1), *row) for n, row in enumerate(texts)
    ]
    expected = [("good", 4, 3, 1, "valence"), ("영화", 1, 1, 0, None)]
    check("review_vocabulary", expected, raw_reviews=raw_reviews)


def test_sweep_thresholds_are_inclusive(check):
    # A weight of 1 scores exactly 0.25.
    lexicon = [*LEXICON, ("fine", "valence", 1.0)]
    rows = [(POSITIVE, "fine"), (NEUTRAL, "bad"), (None, "good")]
    expected = [(pct, 1, 1, 0, 0.5, 1 / 3) for pct in range(5, 30, 5)]
    expected += [(pct, 0, 1, 1, 0.0, 0.0) for pct in range(30, 50, 5)]
    expected += [(pct, 0, 0, 2, 0.5, 2 / 9) for pct in range(50, 100, 5)]
    check(
        "threshold_sweep",
        expected,
        [make_labelled_review("a", None, None, *r) for r in rows],
        lexicon=lexicon,
    )


def test_top_film_ratings_shrink_toward_global_mean(check):
    ratings = [("few", 10), *[("many", 8)] * 5, ("also few", 10), *[(None, 0)] * 5]
    expected = [
        ("unknown", 2023, 1, "many", 5, 140 / 25),
        ("unknown", 2023, 2, "also few", 1, 110 / 21),
        ("unknown", 2023, 3, "few", 1, 110 / 21),
    ]
    films = [
        make_catalog_row(title) for title in ("few", "many", "also few", "unrated")
    ]
    check(
        "top_films_by_genre_year",
        expected,
        [make_labelled_review(t, None, n) for t, n in ratings],
        films,
    )


def test_page_upsert_keeps_latest_successful_fetch(check):
    snapshots = [
        (2, "u", None, 200, "가나", march_datetime(2)),
        (1, "u", None, 200, "tied", march_datetime(2)),
        (3, "u", None, 200, "older", march_datetime(1)),
        (4, "u", None, 404, "gone", march_datetime(3)),
        (5, "v", "a", 200, "no hits", march_datetime(1)),
    ]
    check(
        "upsert_page_store",
        [("u", 2, None, march_datetime(2), 6)],
        page_snapshots=snapshots,
    )


def test_late_arriving_crawl_updates_only_first_seen(check):
    raw_reviews = [
        make_raw_review(1, march_datetime(2)),
        make_raw_review(1, march_datetime(3), text=None),
    ]
    raw_reviews += [make_raw_review(1, march_datetime(1), "old")]
    expected = [(1, "a", None, "8", "2023-02-01", march_datetime(1), march_datetime(3))]
    check("upsert_recrawled_reviews", expected, raw_reviews=raw_reviews)


def test_validation_reports_every_failed_check(check):
    raw_reviews = [
        make_raw_review(1, march_datetime(1), rating="10"),
        make_raw_review(2, march_datetime(1), NO_TITLE, "", "9점", "어제"),
        *[make_raw_review(3, march_datetime(1), "A", rating="-1")] * 2,
    ]
    expected = [
        (2, march_datetime(1), name, 1)
        for name in ("no_title", "no_text", "no_rating", "no_time")
    ]
    expected += [
        (3, march_datetime(1), name, 2)
        for name in ("unlisted_title", "rating_range", "repeated")
    ]
    check(
        "validate_reviews",
        expected,
        films=[make_catalog_row("a")] * 2,
        raw_reviews=raw_reviews,
    )


def test_delivery_audit_reports_encoding_and_status_per_file(check):
    # Synthetic files, some of them malformed.
    catalog_contents = [
        '영화명,순번\n가,"미정"\n,NA\n나\n'.encode("euc-kr"),
        "영화명\n똠\n 미정\n".encode("cp949"),
        "영화명\n".encode("utf-16"),
        "장르\n가\n".encode("utf-8-sig"),
        b"\xff",
        *[b"\n"] * 2,
    ]
    expected = [
        ("catalog", 0, "EUC-KR", "readable", 2, 1, 3, None),
        ("catalog", 1, "CP949", "readable", 2, 0, 0, None),
        ("catalog", 2, "UTF-16", "readable", 0, 0, 0, None),
        ("catalog", 3, "UTF-8", "bad_header", 0, 0, 0, None),
        ("catalog", 4, None, "undecodable", 0, 0, 0, None),
        ("catalog", 5, "UTF-8", "empty", 0, 0, 0, None),
        ("catalog", 6, "UTF-8", "empty", 0, 0, 0, 5),
        ("review", 7, "UTF-8", "empty", 0, 0, 0, None),
        ("review", 8, "CP949", "bad_header", 0, 0, 0, None),
    ]
    check(
        "audit_deliveries",
        expected,
        catalog_files=[
            (n, "c.csv", march_datetime(1), content)
            for n, content in enumerate(catalog_contents)
        ],
        review_files=[(7, "r.csv", b"\n"), (8, "r.csv", catalog_contents[1])],
    )


def test_crawl_plan_reports_reason_for_each_link(check):
    def make_link(movie_id):
        return f"http://b.test:81/moviedb/grade?movieId={movie_id}"

    result_template = "<li class=tit_item><a class=link_tit href='/moviedb/main?movieId={}'>{}</a></li>"
    search_results = [*((n, "a") for n in range(1, 7)), (1, "b"), (7, "unlisted")]
    search_html = "<ul class=list_searchresult>" + "".join(
        result_template.format(*result) for result in search_results * 2
    )
    korean_film_html, more_button_html = (
        "<dt>국가</dt><dd>한국</dd>",
        "<button class='link_fold #more'>",
    )
    pages = [
        (2, None, 1),
        (2, None, 2),
        (3, korean_film_html + more_button_html, 20),
        (4, korean_film_html, 15),
        (4, None, 20),
    ]
    pages += [(5, korean_film_html, 16), (6, more_button_html, 1)]
    snapshots = [
        (n, make_link(movie_id), None, 200, html, march_datetime(day))
        for n, (movie_id, html, day) in enumerate(pages)
    ]
    snapshots.append(
        (99, "http://b.test:81?q=a/b", "a", 200, search_html, march_datetime(1))
    )
    expected = [
        (make_link(1), "a", "never_fetched", 0, None),
        (make_link(2), "a", "failed", 2, None),
        (make_link(3), "a", "unexpanded", 1, None),
        (make_link(4), "a", "too_early", 2, march_datetime(16)),
    ]
    films = [
        make_catalog_row("a"),
        make_catalog_row("a", "20230302"),
        make_catalog_row("b"),
    ]
    check("plan_next_crawl", expected, films=films, page_snapshots=snapshots)
