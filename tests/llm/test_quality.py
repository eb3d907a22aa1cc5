"""Tests for quality metrics against a Python reference, and for cascade ordering and short-circuiting."""

import re
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql.functions import raise_error, size, when

from reeltide.llm import quality
from reeltide.llm.quality import Step, apply_cascade, order_rules_greedily, plan_cascade
from tests.llm.corpus import (
    assert_no_python_udfs,
    assert_results,
    create_corpus_df,
    generate_words,
    text,
    with_edge_case_rows,
    split_words,
)
from tests.support import get_physical_plan

METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words"
DEFAULT_ORDER_STEPS = [Step(rule, 1, 0) for rule in quality.RULES]


def brute_force_metrics(content):
    words = split_words(content)
    lines = [line for line in content.split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", content))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng, fragments = Random(5), ["a ", "a ", "b ", "\n", "\r\n", "#<😀> "]
    random_texts = ["".join(rng.choices(fragments, k=n)) for n in range(0, 200, 5)]
    rows = with_edge_case_rows([*random_texts, "x " * 8, "x " * 9, "x " * 20_000])
    metrics = {name: getattr(quality, name) for name in METRIC_COLUMNS.split()}
    result_df = apply_cascade(create_corpus_df(spark, rows), [], metrics)
    expected = [
        (doc_id, *brute_force_metrics(content or ""), True) for doc_id, content in rows
    ]
    assert_results(result_df, f"doc_id {METRIC_COLUMNS} kept", expected)


def test_each_rule_rejects_low_quality_text_and_keeps_prose(spark):
    rejection_reasons = {
        None: "too_short",
        text(1, 19): "too_short",
        text(1, 20): None,
        f"{text(1, 15)} {text(2, 70)} {text(1, 15)}": None,
        f"{text(1, 15)} {text(2, 69)} {text(1, 15)}": "repeats_itself",
        "\nthe same line\n".join(generate_words(1, 30)): "repeats_lines",
        " | ".join(generate_words(1, 30)): "full_of_symbols",
        " ".join(word * 4 for word in generate_words(1, 30)): "odd_word_length",
        text(1).upper(): "shouts",
        " ".join(map(str, range(1000, 1030))): "lacks_letters",
    }
    result_df = apply_cascade(
        create_corpus_df(spark, enumerate(rejection_reasons)), DEFAULT_ORDER_STEPS
    )
    expected = [
        (content, not reason, reason) for content, reason in rejection_reasons.items()
    ]
    assert_results(result_df, "text kept rejected_by", expected)
    assert_no_python_udfs(result_df)


def test_filtering_on_kept_column_tokenizes_text_once(spark):
    docs_df = create_corpus_df(spark, [(1, text(1))]).repartition(2)
    filtered_df = apply_cascade(docs_df, DEFAULT_ORDER_STEPS[:2]).filter("kept")
    assert get_physical_plan(filtered_df).count("regexp_extract_all") == 1


def test_cascade_short_circuits_after_rejection(spark):
    def raise_on_short_text(_, words):
        return when(size(words) < 20, raise_error("evaluated")).otherwise(False)

    steps = [DEFAULT_ORDER_STEPS[0], Step(raise_on_short_text, 1, 0)]
    result_df = apply_cascade(
        create_corpus_df(spark, [(1, "short"), (2, text(1))]).repartition(2), steps
    )
    assert_results(result_df, "doc_id kept", [(1, False), (2, True)])


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = ["cheap", "same again", "dear", "idle"]
    costs = np.array([10, 11, 100, 5])
    rejection_matrix = np.array([[1, 1, 1, 0], [0, 0, 1, 0], [0, 0, 0, 0]])
    counts = np.array([20, 40, 40])
    steps = order_rules_greedily(rules, rejection_matrix, counts, costs)
    assert steps == [
        ("cheap", 10, 0.2),
        ("dear", 100, 0.5),
        ("idle", 5, 0),
        ("same again", 11, 0),
    ]


def test_planner_estimates_cost_and_selectivity_from_sample(spark):
    texts = [text(n, 5_000) for n in range(12)]
    rows = enumerate([*texts[:9], *map(str.upper, texts[9:])])
    rules = [quality.repeats_itself, quality.too_short, quality.shouts]
    steps = plan_cascade(create_corpus_df(spark, rows), rules)
    assert [(step.rule, step.rejection) for step in steps] == [
        (quality.shouts, 0.25),
        (quality.too_short, 0),
        (quality.repeats_itself, 0),
    ]


def test_empty_input(spark):
    empty_df = create_corpus_df(spark, [])
    steps = plan_cascade(empty_df)
    assert steps == DEFAULT_ORDER_STEPS
    assert_results(apply_cascade(empty_df, steps), "kept", [])
