"""Tests for URL rules on hand-picked URLs and the classifier on held-out URLs. All URLs are synthetic."""

from random import Random

import numpy as np
import pytest

from reeltide.llm.urls import ALLOW, BLOCK, UrlRule, fit_url_classifier, classify_urls
from tests.llm.corpus import (
    assert_results,
    generate_words,
    collect_results,
    with_conflicting_columns,
)
from tests.support import create_df

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "a.test", "/"),
    UrlRule(BLOCK, "test", "/x/"),
]


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        create_df(spark, "url string", [(url,) for url in urls])
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/" + "p" * 100_000
    expected = [
        (
            "http://M.Example.org/en/12?a#b",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/12", "example.org", "/EN/12", "org/", ALLOW),
        ("http://anexample.org/en/12", "anexample.org", "/en/12", "org/", ALLOW),
        ("http://example.org?next=ftp://b.org/", "example.org", "", None, ALLOW),
        ("://É.org:80/a\nb#/c", "É.org:80", "/a\nb", None, ALLOW),
        ("http://a.test/x/", "a.test", "/x/", "test/x/", BLOCK),
        (f"http://org{long_path}", "org", long_path, "org/", ALLOW),
        *[(url, "", "", None, ALLOW) for url in (None, None, "", "example.org/en/1")],
    ]
    result_df = classify_urls(
        create_pages_df(spark, [row[0] for row in expected]), RULES, None
    )
    assert_results(result_df, "url host path rule verdict", expected)


def test_classifier_accuracy_on_held_out_urls(spark):
    rng, rows = Random(7), []
    for n, name in enumerate(generate_words(7, 300)):
        topic = rng.choice(["casino", "pills"] if n % 2 else ["library", "garden"])
        url_variants = [
            f"https://{topic}-{name}.test/{n}",
            f"http://{name}.test/best{topic}",
        ]
        rows.append((rng.choice(url_variants), bool(n % 2)))
    classifier = fit_url_classifier(
        create_df(spark, LABELLED_URL_SCHEMA, [*rows[:200], (None, True), ("", None)])
    )
    held_out_labels = dict([*rows[200:], (None, False), ("http://casino.org/", False)])
    predictions = collect_results(
        classify_urls(create_pages_df(spark, held_out_labels), RULES, classifier),
        "url",
        "verdict",
    )
    assert (
        np.mean(
            [(verdict == BLOCK) == held_out_labels[url] for url, verdict in predictions]
        )
        == 1
    )
    assert_results(
        classify_urls(create_pages_df(spark, []), RULES, classifier), "verdict", []
    )


@pytest.mark.parametrize("rows", [[], [("http://a.test/", True)]])
def test_fit_returns_none_without_both_classes(spark, rows):
    assert fit_url_classifier(create_df(spark, LABELLED_URL_SCHEMA, rows)) is None
