"""Tests for decontamination using synthetic benchmark questions: exact copies, template variants and near misses."""

import pytest

from reeltide.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    assert_results,
    create_corpus_df,
    text,
    with_edge_case_rows,
)
from tests.support import create_df

QUESTION_TEMPLATE = "{} walks {} to see {}, and then {} walks back with {} while {} counts the steps of {} too."
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "3 km", "Bob", "Ann", "Bob", "Ann", "Bob"
)
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Mei Li", "12.5 miles", "Raj", "Mei Li", "Raj", "Mei Li", "Raj"
)
SHORT_QUESTION = "which river flows through Paris?"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_QUESTION),
    (1, BENCHMARK_QUESTION),
    (2, SHORT_QUESTION),
    (3, SHORT_QUESTION),
    (4, text(4, 40)),
    (None, text(5, 20)),
]
UNUSABLE_ITEMS = [
    (6, None),
    (7, ""),
    (8, "yes or no"),
    (9, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
]
UNCONTAMINATED_RESULT = False, [], 0.0, False

CASES = {
    f"{text(10)} {BENCHMARK_QUESTION} {text(11)}": (True, [1], 1.0, False),
    BENCHMARK_QUESTION.upper().replace(" ", "!! "): (True, [1], 1.0, False),
    QUESTION_VARIANT: (True, [1], 1.0, True),
    QUESTION_TEMPLATE.format(
        "Mei", "twelve feet", "Raj", "Kim", "Lea", "Max", "Ida"
    ): UNCONTAMINATED_RESULT,
    "so which river flows through Rome, he asked": (True, [2, 3], 1.0, True),
    f"{text(12, 20_000)} {text(4, 20)}": (True, [4], 0.5, False),
    text(4, 12): UNCONTAMINATED_RESULT,
    text(5, 20): (True, [], 1.0, False),
    "yes or no: 9 8 7 6 5 4 3 2 1 0 9 8 7 6": UNCONTAMINATED_RESULT,
}
RESULT_COLUMNS = "doc_id contaminated item_ids coverage reparameterised"


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def test_templates_match_only_with_consistent_slots(spark):
    rows = with_edge_case_rows(CASES)
    rows += [
        rows[0],
        (None, BENCHMARK_QUESTION.upper().replace(" ", "!! ")),
        (0, text(13)),
    ]
    docs_df = create_corpus_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, BENCHMARK_ITEMS + UNUSABLE_ITEMS)
    result_df = find_contamination(docs_df, benchmark_df)
    assert_results(
        result_df,
        RESULT_COLUMNS,
        [
            (doc_id, *CASES.get(content, UNCONTAMINATED_RESULT))
            for doc_id, content in rows
        ],
    )
    assert_no_python_udfs(result_df)
    clean_rows = [
        row
        for row in rows
        if CASES.get(row[1], UNCONTAMINATED_RESULT) == UNCONTAMINATED_RESULT
    ]
    assert_results(drop_contaminated(docs_df, benchmark_df), "doc_id text", clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (EDGE_CASE_ROWS, [])]
)
def test_empty_corpus_or_benchmark(spark, rows, items):
    result_df = find_contamination(
        create_corpus_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_results(
        result_df,
        RESULT_COLUMNS,
        [(doc_id, *UNCONTAMINATED_RESULT) for doc_id, _ in rows],
    )
