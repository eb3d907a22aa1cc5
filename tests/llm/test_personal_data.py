"""Tests for pattern-based PII detection and bootstrapping from seeds. All data is synthetic."""

import re
from random import Random

from reeltide.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.corpus import (
    assert_no_python_udfs,
    assert_results,
    create_corpus_df,
    collect_results,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, create_df


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
]
TEXT_FRAGMENTS = [
    *(
        "a.b@mail.example",
        "@x.y",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
        "+1 (555) 010-0199",
    ),
    *("4111111111111111", "4111-1111 1111-1111", "4111111111111112", "+49", "é😀"),
    *" \n\n.+-_7x",
]


def brute_force_pii_spans(content):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in PII_RULES
        for match in re.finditer(pattern, content or "")
        if is_valid(match[0])
    ]


def test_structured_pii_spans_match_reference_regexes(spark):
    rng = Random(6)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(300)]
    long_texts = ["1 " * 30_000, "a@b" + ".c" * 30_000, "me@mail.example " * 3_000]
    rows = with_edge_case_rows([*random_texts, *long_texts])
    result_df = find_personal_data(
        create_corpus_df(spark, rows), bootstrap=BootstrapConfig(iterations=0)
    )
    assert_no_python_udfs(result_df)
    structured_spans = [
        (
            doc_id,
            [tuple(span.values()) for span in spans if span["kind"] != "identifier"],
        )
        for doc_id, spans in collect_results(result_df, "doc_id", "spans")
    ]
    assert_same_rows(
        structured_spans,
        [(doc_id, brute_force_pii_spans(content)) for doc_id, content in rows],
    )


def test_bootstrapping_expands_seeds_only_through_reliable_patterns(spark):
    expected_redactions = {
        **{f"Reach me: u{n}@mail.example": "Reach me: [EMAIL]" for n in range(30)},
        **{f"reach  me: handle{n}x": "reach  me: [IDENTIFIER]" for n in range(7)},
        **{f"😀 alias handle{n}x!": "😀 alias [IDENTIFIER]!" for n in range(7)},
        "alias second-hop-77": "alias [IDENTIFIER]",
        **{f"patient no. P-0000{n}": "patient no. [IDENTIFIER]" for n in range(5)},
        **{f"model 10.0.0.{n}": "model [IP]" for n in range(3)},
        **{f"model XK-900{n}": f"model XK-900{n}" for n in range(9)},
        'password = "made-up-123"; alias 2023-11-25': 'password = "[IDENTIFIER]"; alias 2023-11-25',
        f"with AKIA{'X' * 16}, not AKIAKIA": "with [IDENTIFIER], not AKIAKIA",
        "to root@10.0.0.1 or +1 555 0100 10.1.1.1.": "to [EMAIL] or [PHONE].",
    }
    rows = [*with_edge_case_rows(expected_redactions), *[(None, "model 10.0.0.1")] * 50]
    seeds_df = create_df(
        spark, "value string", [(f"P-0000{n}",) for n in range(4)] + [(None,)]
    )
    result_df = find_personal_data(create_corpus_df(spark, rows), seeds_df)
    redacted_rows = [
        row[:2]
        for row in collect_results(result_df, "doc_id", "redacted_text", "spans")
    ]
    assert_same_rows(
        redacted_rows,
        [
            (doc_id, expected_redactions.get(content, content))
            for doc_id, content in rows
        ],
    )


def test_empty_input(spark):
    result_df = find_personal_data(
        create_corpus_df(spark, []), bootstrap=BootstrapConfig(iterations=1)
    )
    assert_results(result_df, "spans redacted_text", [])
