"""Test the sentiment scoring rules against hand-calculated scores."""

import math

import pytest

from reeltide.language.lexicon import Lexicon
from reeltide.language.scoring import label, score_reviews
from reeltide.schemas import SchemaError
from reeltide.sources.tables import read_table
from tests.support import assert_same_rows, create_df, get_physical_plan

LEXICON_ENTRIES = [
    ("good", "valence", 2.0),
    ("boring", "valence", -1.5),
    ("bad", "valence", -2.0),
    ("meh", "valence", -0.125),
    ("최악", "valence", -3.0),
    ("void", "valence", float("nan")),
    ("very", "booster", 0.293),
    ("not", "negator", None),
    ("but", "contrast", None),
]
EXPECTED_SCORES = [
    (None, 0, 0.0),
    ("good", 1, 0.4588),
    ("good", 1, 0.4588),
    ("GOOD", 1, 0.4588),
    ("GOOD movie", 1, 0.5766),
    ("not good", 1, -0.357),
    ("not not good", 1, 0.2721),
    ("not what I expected, good", 1, 0.4588),
    ("very good", 1, 0.5095),
    ("very very good", 1, 0.5531),
    ("good but boring", 2, -0.3071),
    ("연기가good!!", 1, 0.555),
    ("good!!! !!!", 1, 0.6331),
    ("good bad!", 2, 0.0),
    ("very void!", 1, 0.0),
    ("meh", 1, -0.0323),
    ("최악", 1, -0.6124),
    ("정말 재미있어요", 0, 0.0),
]


@pytest.fixture(scope="module")
def entries(spark):
    return create_df(spark, "token string, kind string, weight double", LEXICON_ENTRIES)


def create_texts_df(spark, texts):
    return create_df(spark, "review_contents string", [(text,) for text in texts])


@pytest.mark.parametrize("inline_limit", [100, 3], ids=["inline", "joined"])
def test_scores_match_expected_values(spark, entries, inline_limit):
    scored_df = score_reviews(
        create_texts_df(spark, [row[0] for row in EXPECTED_SCORES]),
        Lexicon(entries, inline_limit),
    )
    assert_same_rows(scored_df.drop("all_tokens"), EXPECTED_SCORES)


def test_scores_long_text_without_truncation(spark, entries):
    long_text = "good bad " * 50_000 + "최악"
    row = score_reviews(create_texts_df(spark, [long_text]), Lexicon(entries)).first()
    assert (row["valence_tokens"], row["compound"]) == (
        100_001,
        round(-3 / math.sqrt(24), 4),
    )


def test_empty_lexicon_labels_all_reviews_neutral(spark, entries):
    labelled_df = label(
        create_texts_df(spark, ["good", None]), Lexicon(entries.limit(0))
    )
    assert_same_rows(labelled_df, [("good", "중립적"), (None, "중립적")])


def test_schema_error_reports_missing_text_column(spark, entries):
    with pytest.raises(SchemaError, match="review_contents"):
        label(entries, Lexicon(entries))


def test_labelling_large_table_avoids_shuffles_and_python_udfs(
    spark, built_dir, entries, split_everything
):
    plan = get_physical_plan(
        label(read_table(spark, built_dir, "raw_reviews"), Lexicon(entries))
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
