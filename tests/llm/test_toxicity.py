"""Tests for the Levenshtein automaton against a reference edit distance, and for scoring synthetic insults."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reeltide.llm.abuse import Spelling, compute_context_factor
from reeltide.llm.levenshtein import LevenshteinAutomaton, Term
from reeltide.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_results,
    create_corpus_df,
    collect_results,
    text,
    with_edge_case_rows,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
WORD_STRATEGY = st.text("abcé", min_size=1, max_size=6)
TERM_STRATEGY = st.builds(Term, WORD_STRATEGY, st.integers(0, 2), st.booleans())


def compute_edit_distance(term, word):
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term.text, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (term_char != word_char),
                )
            )
    return min(row) if term.is_stem else row[-1]


@given(st.lists(TERM_STRATEGY, max_size=4), st.lists(WORD_STRATEGY))
@example([Term("a", 0, is_stem=True), Term("a", 1, is_stem=True)], ["b"])
@settings(max_examples=150, deadline=None, database=None)
def test_automaton_finds_nearest_term_for_each_word(terms, words):
    matches = zip(
        *LevenshteinAutomaton(terms).match(*Spelling.of(words)[:3]), strict=True
    )
    match_by_index = {i: (terms[term_index], edits) for i, term_index, edits in matches}
    for i, word in enumerate(words):
        distances = [
            compute_edit_distance(term, word)
            for term in terms
            if compute_edit_distance(term, word) <= term.max_edits
        ]
        assert (i in match_by_index) == bool(distances)
        assert not distances or match_by_index[i][1] == compute_edit_distance(
            match_by_index[i][0], word
        ) == min(distances)


@pytest.mark.parametrize(
    ("sentence", "factor"),
    [
        ("what an idiot", 1),
        ("you utter idiot", 2),
        ('"Fine," he nodded. What an idiot, a "genius"', 1),
        ("it's an idiot's idea", 1),
        ("he is not an idiot", 0.5),
        ("she called him an idiot", 0.4),
        ('the sign read "you idiot" in red', 0.15),
        ("on y lit « idiot » en rouge", 0.15),
        ("in reply to\n> you idiot", 0.15),
    ],
)
def test_context_factor_distinguishes_quotation_from_abuse(sentence, factor):
    start = sentence.index("idiot")
    assert compute_context_factor(sentence, start, start + 5) == pytest.approx(factor)


def get_flagged_texts(spark, model, texts):
    rows = with_edge_case_rows(texts)
    scored_rows = collect_results(
        score_toxicity(create_corpus_df(spark, rows), model), "text", "score", "hits"
    )
    assert len(scored_rows) == len(rows)
    assert all(0 <= score <= 1 for _, score, _ in scored_rows)
    return {content: hits for content, score, hits in scored_rows if score >= 0.3}


def test_seed_terms_detect_misspelt_abuse_without_labels(spark):
    model = fit_toxicity(
        create_corpus_df(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    abusive_texts = ["😀 you st*pid 1d10t", "What a MORRON!", "you ｉｄｉｏｔ"]
    hits_by_text = get_flagged_texts(
        spark, model, [*abusive_texts, 'The judge said the word "idiot" is no crime.']
    )
    assert hits_by_text.keys() == set(abusive_texts)
    hits = [tuple(hit.values())[:4] for hit in hits_by_text[abusive_texts[0]]]
    assert hits == [("stupid", 6, 12, 1), ("idiot", 13, 18, 0)]
    assert_results(score_toxicity(create_corpus_df(spark, []), model), "score", [])


def test_model_learns_new_terms_and_benign_near_matches_from_labels(spark):
    toxic_texts = [
        f"{text(n, 20)} {'gorblat' if n % 2 else 'idiot'} {text(-n, 9)}"
        for n in range(1, 31)
    ]
    near_duplicates = [f"{text(500, 30)} gorblat {text(n, 1)}" for n in range(20)]
    clean_texts = [f"{text(n, 20)} idiom {text(1000 + n, 9)}" for n in range(100, 300)]
    rows = list(enumerate([*toxic_texts, *near_duplicates, *clean_texts]))
    labels = [
        *((doc_id, int(doc_id < 50)) for doc_id, _ in rows),
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
    ]
    model = fit_toxicity(
        create_corpus_df(spark, [*rows, (9001, None)]),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    abusive_texts = ["such a gorblat", "you gorbblat", "you idiiot"]
    assert get_flagged_texts(
        spark, model, [*abusive_texts, "you idiom", text(500, 30)]
    ).keys() == set(abusive_texts)
