"""Lexicon-based toxicity scoring with fuzzy matching for misspelt terms.

Training extends a small seed lexicon with words and stems associated with toxic documents, in any
language, and learns which spelling variants are abusive and which are benign. ``levenshtein``
matches the terms, ``abuse`` weights each match by its context, and a logistic regression fitted to
the labels converts a text's total weight to a probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from reeltide.llm.abuse import Lexicon, Spelling
from reeltide.llm.frames import pack_rows, iter_text_slices, with_text_results
from reeltide.llm.levenshtein import LevenshteinAutomaton, Term
from reeltide.llm.words import Words, mix64
from reeltide.operators.sizing import spread
from reeltide.sources.scratch import materialize

# Common English insults, treated as abusive unless the labels indicate otherwise.
SEED_TERMS = (
    """asshole bastard bitch cretin dumbass fuck fucker fucking idiot idiots imbecile
jackass moron morons scum scumbag shithead stupid""".split()
)

MAX_TERMS = 1_000
MAX_SPELLING_VARIANTS = 50_000

_TERM_LENGTHS = range(3, 25)
_STEM_LENGTHS = range(4, 8)
_MIN_STEM_FORMS = 3
# Default weights for matches at edit distance 0, 1 or 2 that have no labelled examples.
_PRIOR_WEIGHTS = np.array([1.0, 0.8, 0.6])
# Priors for the intercept and the amount and density coefficients. With these, one insult, even
# misspelt, scores a short comment above 0.3, while a page of text needs two or three.
_PRIOR_COEFFICIENTS = np.array([-4.0, 2.5, 2.0])
_HITS_SCHEMA = (
    "array<struct<term: string, start: int, end: int, edits: int, weight: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and logistic regression coefficients (``curve``).

    The model size is bounded by ``MAX_TERMS`` and ``MAX_SPELLING_VARIANTS``.
    """

    lexicon: Lexicon
    curve: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_training_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined to ``labels`` on ``doc_id``, with target ``toxic`` (1 or 0).

    At most ``max_training_rows`` labels are used, sampled by a hash of the id. Null labels and ids
    are ignored, conflicting labels resolve to 1, and duplicate texts count once. If either class
    has no examples, the model falls back to the seed terms and the prior coefficients.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter("toxic in (0, 1)")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id")).limit(max_training_rows)
    )
    labelled = docs.select("doc_id", col("text").cast("string")).join(
        sampled_labels, "doc_id"
    )
    examples = spread(materialize(labelled.select("text", "toxic").distinct()))

    vocabulary = materialize(_build_vocabulary(examples))
    vocab_size, toxic, clean = vocabulary.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    terms = [_make_fuzzy_term(word) for word in Spelling.of(seed_terms).plain().split()]
    if not (toxic and clean):
        weights = np.tile(_PRIOR_WEIGHTS, (len(terms), 1))
        return ToxicityModel(
            Lexicon(terms, LevenshteinAutomaton(terms), weights, {}),
            _PRIOR_COEFFICIENTS,
        )
    base_rate = toxic / (toxic + clean)
    terms = list(
        dict.fromkeys(
            [*terms, *_select_discriminative_terms(vocabulary, base_rate, vocab_size)]
        )
    )
    lexicon = _build_weighted_lexicon(terms, vocabulary, base_rate)
    return ToxicityModel(lexicon, _fit_logistic_coefficients(examples, lexicon))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and its lexicon ``hits``, computed per partition from the text alone.

    Texts with no hits, including null and empty ones, all get the same baseline score. Long texts
    are not truncated, and duplicate rows get the same score. Other columns pass through unless they
    collide with an output column, and empty input gives empty output.
    """
    int_fields = dict.fromkeys(("start", "end", "edits"), pa.int32())
    hit_type = pa.struct({"term": pa.string(), **int_fields, "weight": pa.float64()})

    def score_texts(texts: pa.Array) -> list[pa.Array]:
        hits, features = model.lexicon.read(texts.to_pylist())
        return [
            pa.array(_predict_probability(features, model.curve)),
            pa.array(hits, pa.list_(hit_type)),
        ]

    return with_text_results(
        spread(docs), f"score double, hits {_HITS_SCHEMA}", score_texts
    )


def _make_fuzzy_term(word: str) -> Term:
    return Term(word, max_edits=min(len(word) // 5, len(_PRIOR_WEIGHTS) - 1))


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Count the distinct contexts of each ``word`` in ``toxic`` and ``clean`` texts.

    A context is the pair of words around the first occurrence in a text. Counting contexts instead
    of documents stops near duplicates of one toxic text from turning all its rare words into terms.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            spelling = Spelling.of(texts.to_pylist())
            words = Words.split(pa.array([spelling.plain()]))
            hashes = words.hashes()[0]
            doc_indices = spelling.owners(spelling.starts)
            _, first_indices = np.unique(
                hashes + doc_indices.astype(np.uint64), return_index=True
            )
            same_doc = doc_indices[1:] == doc_indices[:-1]
            context_hashes = np.zeros_like(hashes)
            context_hashes[1:] += mix64(hashes[:-1]) * same_doc
            context_hashes[:-1] += hashes[1:] * same_doc
            yield pa.record_batch(
                {
                    "word": words.values.take(first_indices),
                    "label": batch["row"]
                    .field("toxic")
                    .take(doc_indices[first_indices]),
                    "neighbours": context_hashes[first_indices].astype(np.int32),
                }
            )

    contexts = pack_rows(examples).mapInArrow(
        extract_contexts, "word string, label int, neighbours int"
    )
    toxic, clean = (count_if(col("label") == label) for label in (1, 0))
    return (
        contexts.distinct()
        .groupBy("word")
        .agg(toxic.alias("toxic"), clean.alias("clean"))
    )


def _select_discriminative_terms(
    vocabulary: DataFrame, base_rate: float, vocab_size: int
) -> list[Term]:
    """Select words and stems significantly associated with toxic texts.

    The log-likelihood ratio threshold grows with ``vocab_size`` to correct for multiple testing.
    """
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    full_word = when(
        length(word).isin(*_TERM_LENGTHS), struct(word, lit(False).alias("stem"))
    )
    stems = [
        when(
            length(word) >= n, struct(word[1:n].alias("word"), lit(True).alias("stem"))
        )
        for n in _STEM_LENGTHS
    ]
    candidates = vocabulary.select(
        toxic, clean, inline(array_compact(array(full_word, *stems)))
    )
    term_counts = candidates.groupBy("word", "stem").agg(
        F.sum(toxic).alias("toxic"),
        F.sum(clean).alias("clean"),
        count_if(toxic > 0).alias("forms"),
    )
    toxic_rate = toxic / (toxic + clean)
    clean_llr = when(
        clean > 0, clean * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = toxic * log(toxic_rate / base_rate) + clean_llr
    significant = term_counts.filter(
        (toxic_rate >= (1 + base_rate) / 2)
        & (log_likelihood_ratio >= math.log(vocab_size))
        & (~col("stem") | (col("forms") >= _MIN_STEM_FORMS))
    )
    top_terms = significant.orderBy(log_likelihood_ratio.desc(), "word", "stem").take(
        MAX_TERMS
    )
    return [
        Term(row.word, is_stem=True) if row.stem else _make_fuzzy_term(row.word)
        for row in top_terms
    ]


def _build_weighted_lexicon(
    terms: list[Term], vocabulary: DataFrame, base_rate: float
) -> Lexicon:
    """Weight matching words by their labels, pooling words seen once to estimate unseen ones."""
    automaton = LevenshteinAutomaton(terms)

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelling = Spelling.of(batch["word"].to_pylist())
            word_indices, term_ids, edits = automaton.match(*spelling[:3])
            matched = batch.take(spelling.owners(spelling.starts[word_indices]))
            names = [*matched.schema.names, "term", "edits"]
            yield pa.record_batch([*matched.columns, term_ids, edits], names)

    def estimate_weight(toxic: int, clean: int, edits: int) -> float:
        excess_toxic = (toxic - base_rate * (toxic + clean)) / (1 - base_rate)
        return (
            max(
                (excess_toxic + math.sqrt(_PRIOR_WEIGHTS[edits])) / (toxic + clean + 1),
                0,
            )
            ** 2
        )

    schema = "word string, toxic bigint, clean bigint, term bigint, edits bigint"
    matches = materialize(vocabulary.mapInArrow(match_terms, schema))
    frequency = col("toxic") + col("clean")
    frequent = (
        matches.filter(frequency > 1)
        .orderBy(frequency.desc(), "word")
        .take(MAX_SPELLING_VARIANTS)
    )
    variant_weights = {
        row.word: estimate_weight(row.toxic, row.clean, row.edits) for row in frequent
    }
    weights = np.tile(_PRIOR_WEIGHTS, (len(terms), 1))
    singleton_counts = (
        matches.filter(frequency == 1).groupBy("term", "edits").sum("toxic", "clean")
    )
    for term_id, edits, toxic, clean in singleton_counts.collect():
        weights[term_id, edits] = estimate_weight(toxic, clean, edits)
    return Lexicon(terms, automaton, weights, variant_weights)


def _fit_logistic_coefficients(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit a logistic regression on aggregated features, L2-regularized towards the priors."""

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(column) for column in lexicon.read(texts.to_pylist())[1].round(2).T
        ]

    featurized = with_text_results(
        examples, "amount double, density double", extract_features
    )
    grouped = np.array(
        sorted(featurized.groupBy("amount", "density", "toxic").count().collect())
    )
    features = grouped[:, :2]
    labels = grouped[:, 2]
    counts = grouped[:, 3]
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    coefs = _PRIOR_COEFFICIENTS.copy()
    for _ in range(100):
        probs = _predict_probability(features, coefs)
        gradient = design_matrix.T @ (counts * (labels - probs)) - (
            coefs - _PRIOR_COEFFICIENTS
        )
        hessian = design_matrix.T * (
            counts * probs * (1 - probs)
        ) @ design_matrix + np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(np.abs(step).max(), 1)
    return coefs


def _predict_probability(features: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((coefs[0] + features @ coefs[1:]) / 2)) / 2
