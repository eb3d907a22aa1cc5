"""Unit tests for column expressions."""

from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col

from reeltide.functions import links, numbers, sentiment, text, times
from tests.support import evaluate


def assert_column_results(spark, column, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column, cases, data_type), strict=True))
        == cases
    )


def test_parse_review_time(spark):
    parsed = times.parse_review_time(
        col("x"), times.local_time_literal("2023-11-05 16:00:00")
    )
    valid = {
        "3시간전": datetime(2023, 11, 5, 13),
        "\xa017 시간전 (수정됨)": datetime(2023, 11, 4, 23),
        "999999시간전": datetime(1909, 10, 8, 1),
        "2023. 11. 02. 10:00": datetime(2023, 11, 2, 10),
        " 2023.1.2 9:05:07\n": datetime(2023, 1, 2, 9, 5, 7),
        "2023. 11. 2.": datetime(2023, 11, 2),
        "2024-02-29": datetime(2024, 2, 29),
        "2023-03-12T2:30": datetime(2023, 3, 12, 2, 30),
    }
    invalid = [
        *(
            None,
            "",
            "작성 시간 없음",
            "5분전",
            "어제",
            "몇시간전",
            "3시간 전",
            "-3시간전",
            "３시간전",
        ),
        *(
            "1234567시간전",
            "2023-02-29",
            "2023-1-02",
            "2023. 11. 2.T10:00",
            "2023. 11. 2.10:00",
        ),
        *(
            "2023-11-02 24:00",
            "2023-11-02 10:00:60",
            "2023-11-02  10:00",
            "2023-11-02 10:00Z",
        ),
    ]
    actual = evaluate(spark, parsed.cast("string"), [*valid, *invalid])
    assert actual == [*map(str, valid.values()), *[None] * len(invalid)]


def test_malformed_crawl_time_fails_fast(spark):
    with pytest.raises(ValueError):
        times.local_time_literal("yesterday")


def test_parse_release_date(spark):
    invalid = dict.fromkeys(
        ["20230231", "202311", "미정", "20231101\n", "2023-11-01", "", None]
    )
    parsed = times.parse_release_date(col("x"))
    assert_column_results(spark, parsed, {"20240229": date(2024, 2, 29), **invalid})
    assert_column_results(
        spark, parsed, {20231101: date(2023, 11, 1), 202311: None}, "int"
    )


def test_parse_rating(spark):
    invalid = dict.fromkeys(
        ["NaN", "9점", "8/10", "7,5", "8.", ".5", "1e1", "평점 없음", "", None]
    )
    valid = {"8": 8.0, "\xa07.5\n": 7.5, "-1": -1.0, "+11": 11.0}
    assert_column_results(spark, numbers.parse_rating(col("x")), {**valid, **invalid})


def test_parse_count(spark):
    invalid = dict.fromkeys(["2147483648", "-1", " 5", "1.0", ",", None])
    assert_column_results(
        spark,
        numbers.parse_count(col("x"), "int"),
        {"12,345": 12345, "007": 7, **invalid},
    )


def test_strip_text_removes_only_unicode_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    cases = {
        "\N{IDEOGRAPHIC SPACE}\n a b\xa0\t": "a b",
        f"{zero_width}a\x1f": f"{zero_width}a\x1f",
    }
    assert_column_results(
        spark, text.strip_text(col("x")), {**cases, " ": "", None: None}
    )


def test_null_and_non_string_values_become_empty_strings(spark):
    assert_column_results(spark, text.text_or_empty(col("x")), {"a": "a", None: ""})
    assert_column_results(
        spark, text.text_or_empty(col("x")), {1.5: "", None: ""}, "double"
    )


def test_extract_tokens_and_words(spark):
    tokens = {
        "연기가good!!": ["연기가", "good", "!!"],
        "Don't've 3D×ㅋㅋ👍👍": ["Don't", "'", "ve", "3", "D", "×", "ㅋㅋ", "👍", "👍"],
        "\xa0\t\n": [],
        None: [],
    }
    assert_column_results(spark, text.extract_tokens(col("x")), tokens)
    words = {
        "ÉLAN 10점 ㅠㅠ!": ["élan", "점", "ㅠㅠ"],
        "리뷰 내용 없음": [],
        "?": [],
        None: [],
    }
    non_latin1 = {"aİb\N{KELVIN SIGN}cŸdẞe\N{ANGSTROM SIGN}": list("abcde")}
    assert_column_results(spark, text.extract_words(col("x")), {**words, **non_latin1})


@given(st.lists(st.text(), min_size=50))
@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_tokenization_is_idempotent(spark, texts):
    tokens = text.extract_tokens(col("x"))
    assert all(
        evaluate(spark, text.extract_tokens(array_join(tokens, " ")) == tokens, texts)
    )


def test_builds_absolute_review_page_urls(spark):
    link = links.to_review_page_url(
        links.to_absolute_url(col("x"), "https://a.example")
    )
    cases = {
        "/main?id=1&from=main?q": "https://a.example/grade?id=1&from=grade?q",
        None: None,
    }
    assert_column_results(spark, link, {**cases, "/main": "https://a.example/main"})


def test_sentiment_labels_and_polarity(spark):
    boundary_cases = {
        0.05: "긍정적",
        0.0499: "중립적",
        -0.0499: "중립적",
        -0.05: "부정적",
    }
    assert_column_results(
        spark, sentiment.classify_sentiment(col("x")), boundary_cases, "double"
    )
    labels = {"긍정적": 1, "부정적": -1, "중립적": 0, " 긍정적": 0, None: 0}
    assert_column_results(spark, sentiment.label_to_polarity(col("x")), labels)
