"""Quality rules applied as a short-circuit cascade of native Spark expressions.

Each rule is profiled on a sample to measure its cost and which documents it rejects. Rules are then
ordered by rejection rate per unit cost, counting only documents that pass the earlier rules (Babu
et al., "Adaptive Ordering of Pipelined Stream Filters", 2004). Evaluation of a document stops at
the first rule that rejects it.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    get,
    lit,
    reflect,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reeltide.functions.columns import evaluate_once
from reeltide.llm.arrays import count_covered_positions
from reeltide.llm.frames import pack_rows, row_text, unpack_rows, with_pushdown_barrier
from reeltide.llm.words import WORD_PATTERN, split_words
from reeltide.operators.sizing import spread

# Metrics and rules are column expressions over a document's text and its words.
TextExpression = Callable[[Column, Column], Column]

REPEAT_WINDOW = 8


def n_words(_: Column, words: Column) -> Column:
    """Count the words."""
    return size(words).cast("bigint")


def word_chars(_: Column, words: Column) -> Column:
    """Count the code points across all words."""
    return F.length(array_join(words, "")).cast("bigint")


def n_symbols(text: Column, _: Column) -> Column:
    """Count the characters typical of markup and tables rather than prose."""
    return regexp_count(text, lit("[#*$%&|<>]")).cast("bigint")


def n_dup_lines(text: Column, _: Column) -> Column:
    """Count the lines that duplicate an earlier line, ignoring lines without words."""
    return evaluate_once(_split_lines(text), _repeats).cast("bigint")


def n_repeat_words(_: Column, words: Column) -> Column:
    """Count the words covered by any ``REPEAT_WINDOW``-word window that occurs more than once."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    # A hash prefilter rules out most texts. The rest get an exact comparison of the words.
    may_repeat = (size(words) > REPEAT_WINDOW) & (evaluate_once(hashes, _repeats) > 0)

    def build_window(start: Column) -> Column:
        ngram = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(ngram.alias("wording"), start.alias("start"))

    duplicate_starts = evaluate_once(
        sort_array(transform(starts, build_window)), _starts_of_equal_neighbours
    )
    return (
        when(may_repeat, count_covered_positions(duplicate_starts, lit(REPEAT_WINDOW)))
        .otherwise(0)
        .cast("bigint")
    )


def too_short(text: Column, words: Column) -> Column:
    """Reject documents with fewer than 20 words."""
    return n_words(text, words) < 20


def repeats_itself(text: Column, words: Column) -> Column:
    """Reject documents where over 30% of the words are in repeated windows."""
    return 100 * n_repeat_words(text, words) > 30 * n_words(text, words)


def repeats_lines(text: Column, _: Column) -> Column:
    """Reject documents where over 30% of the characters are in duplicates of earlier lines."""

    def count_chars(lines: Column) -> Column:
        return F.length(array_join(lines, ""))

    return evaluate_once(
        _split_lines(text),
        lambda lines: count_chars(array_distinct(lines)) < 0.7 * count_chars(lines),
    )


def full_of_symbols(text: Column, words: Column) -> Column:
    """Reject documents with more than one symbol per ten words."""
    return 10 * n_symbols(text, words) > n_words(text, words)


def odd_word_length(text: Column, words: Column) -> Column:
    """Reject documents whose mean word length is below 2 or above 15 characters."""
    mean_length = try_divide(word_chars(text, words), n_words(text, words))
    return evaluate_once(mean_length, lambda length: ~length.between(2, 15))


def shouts(text: Column, words: Column) -> Column:
    """Reject documents with more than one run of uppercase letters per two words."""
    return 2 * regexp_count(text, lit(r"\p{Lu}{2,}+")) > n_words(text, words)


def lacks_letters(text: Column, words: Column) -> Column:
    """Reject documents where over 30% of the words contain no letters."""
    non_alpha_count = size(F.filter(words, lambda word: ~word.rlike(r"\p{L}")))
    return non_alpha_count > 0.3 * n_words(text, words)


RULES = (
    too_short,
    repeats_itself,
    repeats_lines,
    full_of_symbols,
    odd_word_length,
    shouts,
    lacks_letters,
)


class Step(NamedTuple):
    """A rule, its ``cost`` in nanoseconds per document, and its rejection rate on its input."""

    rule: TextExpression
    cost: float
    rejection: float


def plan_cascade(
    docs: DataFrame, rules: Sequence[TextExpression] = RULES, sample_rows: int = 2_000
) -> list[Step]:
    """Order the rules by profiling them on about ``sample_rows`` documents.

    Ties are broken by cost, then by input order. All rules tie on an empty table.
    """
    fraction = min(sample_rows / max(docs.count(), 1), 1.0)
    sample_df = _pack_with_words(docs.select("text").sample(fraction, seed=0))
    # Array elements are evaluated in order, so the clock is read before and after every rule.
    clock = reflect(lit("java.lang.System"), lit("nanoTime"))
    reading_exprs = [
        clock,
        *(expr for rule in rules for expr in (_is_rejected_by(rule), clock)),
    ]
    timed_df = sample_df.select(
        array(*[expr.cast("bigint") for expr in reading_exprs]).alias("readings")
    )
    readings = col("readings")
    outcome_indices = range(1, len(reading_exprs), 2)
    stats_df = timed_df.groupBy(array(*[readings[i] for i in outcome_indices])).agg(
        count("*"),
        array(*[F.sum(readings[i + 1] - readings[i - 1]) for i in outcome_indices]),
    )
    stats = stats_df.collect() or [([0] * len(rules), 1, [0] * len(rules))]
    outcomes, counts, elapsed_ns = (
        np.array(column) for column in zip(*stats, strict=True)
    )
    return order_rules_greedily(
        rules, outcomes, counts, elapsed_ns.sum(axis=0) / counts.sum()
    )


def order_rules_greedily(
    rules: Sequence[TextExpression],
    outcomes: np.ndarray,
    counts: np.ndarray,
    costs: np.ndarray,
) -> list[Step]:
    """Order rules by rejection rate per cost, given document ``counts`` per row of ``outcomes``."""
    steps, remaining, costs = [], list(range(len(rules))), np.maximum(costs, 1.0)
    while remaining:
        rejection_rates = counts @ outcomes / max(counts.sum(), 1)
        *_, best = min((-rejection_rates[i] / costs[i], costs[i], i) for i in remaining)
        steps.append(
            Step(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        counts = counts * (outcomes[:, best] == 0)
        remaining.remove(best)
    return steps


def apply_cascade(
    docs: DataFrame,
    steps: Sequence[Step],
    metrics: Mapping[str, TextExpression] | None = None,
) -> DataFrame:
    """Add any ``metrics``, ``kept``, and ``rejected_by`` (the first rejecting rule, or null).

    Step order affects only the cost and ``rejected_by``. No shuffle is required.

    Null or empty text has no words, and a rule that evaluates to null doesn't reject. Long texts
    are not truncated, and duplicate rows get the same result. Other columns pass through unless
    they collide with an output column. Empty input gives empty output.
    """
    reasons = [when(_is_rejected_by(step.rule), step.rule.__name__) for step in steps]
    first_reason = coalesce(*reasons, lit(None).cast("string"))
    evaluated_df = with_pushdown_barrier(
        _pack_with_words(spread(docs)), "reason", first_reason
    )
    metric_cols = {
        name: metric(row_text(), col("words"))
        for name, metric in (metrics or {}).items()
    }
    return unpack_rows(
        evaluated_df,
        **metric_cols,
        kept=col("reason").isNull(),
        rejected_by=col("reason"),
    )


def _pack_with_words(docs: DataFrame) -> DataFrame:
    return with_pushdown_barrier(pack_rows(docs), "words", split_words(row_text()))


def _is_rejected_by(rule: TextExpression) -> Column:
    return coalesce(rule(row_text(), col("words")), lit(False))


def _split_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _repeats(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _starts_of_equal_neighbours(windows: Column) -> Column:
    def has_adjacent_duplicate(window: Column, i: Column) -> Column:
        return window["wording"].isin(
            *[get(windows, i + offset)["wording"] for offset in (-1, 1)]
        )

    return F.filter(windows, has_adjacent_duplicate)["start"]
