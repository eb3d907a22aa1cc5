"""Matching and weighting abusive terms in a batch of texts: the per-task part of ``toxicity``."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reeltide.llm.levenshtein import LevenshteinAutomaton, Term
from reeltide.llm.words import counts_to_offsets

# Leetspeak substitutions. Digits are mapped everywhere, symbols only inside a word.
_LEET_DIGIT_MAP = str.maketrans("013457", "oieast")
_LEET_SYMBOL_MAP = {"@": "a", "$": "s", "*": "*"}

_WINDOW_CHARS = 120
_CUE_WINDOW_WORDS = 4
_OPENING_QUOTE_PATTERN = re.compile(
    r"""(?:(?<!\w)["'](?=\w)|[“„«‘])(?:[^"'“”«»‘’]|(?<=\w)['’](?=\w))*$"""
)
_CLOSING_QUOTE_PATTERN = re.compile(r"""[^"“«]*?(?:(?<=\S)["'“’](?!\w)|[”»])""")
_QUOTED_LINE_PATTERN = re.compile(r"^>.*\Z", re.MULTILINE)
_CUE_WORD_PATTERN = re.compile(r"\w+(?:'\w+)?")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]")

# Weight multipliers for cue words just before a term: reported speech, negation and direct address.
_CUE_FACTORS = (
    (
        frozenset(
            "said says wrote called calling quoted word words term slur insult".split()
        ),
        0.4,
    ),
    (frozenset("not never isn't aren't wasn't nobody".split()), 0.5),
    (frozenset("you your you're youre u ur".split()), 2.0),
)
_QUOTED_FACTOR = 0.15


def _normalize_code_point(code_point: int) -> int:
    normalized = (
        unicodedata.normalize("NFKC", chr(code_point))
        .lower()
        .translate(_LEET_DIGIT_MAP)
    )
    return (
        ord(normalized[0]) if unicodedata.category(chr(code_point))[0] in "LMN" else 0
    )


_NORMALIZED_CODE_POINTS = np.array(
    [_normalize_code_point(code_point) for code_point in range(2**16)], np.uint32
)


class Spelling(NamedTuple):
    """Texts packed into one array of normalised lower-case ``letters``, with 0 between words."""

    letters: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Spelling":
        """Normalise and pack non-null texts, preserving character offsets within each text."""
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        letters = _NORMALIZED_CODE_POINTS.take(code_points, mode="clip")
        for symbol, letter in _LEET_SYMBOL_MAP.items():
            indices = np.flatnonzero(code_points == ord(symbol))
            letters[
                indices[(letters[indices - 1] > 0) & (letters[indices + 1] > 0)]
            ] = ord(letter)
        word_boundaries = np.flatnonzero(np.diff(letters > 0)) + 1
        text_starts = (
            counts_to_offsets(np.array([len(text) + 1 for text in texts], int)) + 1
        )
        return cls(letters, word_boundaries[0::2], word_boundaries[1::2], text_starts)

    def plain(self) -> str:
        """Decode ``letters`` to a string with spaces between words."""
        return (
            np.maximum(self.letters, ord(" "))
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.text_starts, positions, side="right") - 1


class TermMatch(NamedTuple):
    """A matched term with its code point offsets and context-adjusted weight."""

    term: str
    start: int
    end: int
    edits: int
    weight: float


@dataclass(frozen=True)
class Lexicon:
    """Terms with ``weights[term, edits]`` from 0 to 1, and weight overrides for specific spellings."""

    terms: Sequence[Term]
    automaton: LevenshteinAutomaton
    weights: np.ndarray
    spellings: Mapping[str, float]

    def read(self, texts: Sequence[str]) -> tuple[list[list[TermMatch]], np.ndarray]:
        """Return each text's matches and two log-scaled features: total abuse weight and density."""
        spelling = Spelling.of(texts)
        matches_by_text = [[] for _ in texts]
        for text_index, match in self._hits(texts, spelling):
            matches_by_text[text_index].append(match)
        total_weights = np.array(
            [_sum_discounted_weights(matches) for matches in matches_by_text]
        )
        word_counts = np.diff(np.searchsorted(spelling.starts, spelling.text_starts))
        return matches_by_text, np.log1p(
            np.stack([total_weights, 100 * total_weights / (word_counts + 50)], axis=1)
        )

    def _hits(
        self, texts: Sequence[str], spelling: Spelling
    ) -> Iterator[tuple[int, TermMatch]]:
        word_indices, term_indices, edit_distances = self.automaton.match(*spelling[:3])
        starts = spelling.starts[word_indices]
        stops = spelling.stops[word_indices]
        normalized_text = spelling.plain()
        text_indices = spelling.owners(starts)
        match_columns = (
            text_indices,
            spelling.text_starts[text_indices],
            starts,
            stops,
            term_indices,
            edit_distances,
        )
        for text_index, text_start, start, stop, term_index, distance in zip(
            *(c.tolist() for c in match_columns), strict=True
        ):
            if weight := self.spellings.get(
                normalized_text[start:stop], self.weights[term_index, distance]
            ):
                start = start - text_start
                stop = stop - text_start
                weight *= compute_context_factor(texts[text_index], start, stop)
                yield text_index, TermMatch(
                    self.terms[term_index].text, start, stop, distance, float(weight)
                )


def compute_context_factor(text: str, start: int, end: int) -> float:
    """Return a span's weight multiplier: below 1 if quoted, reported or negated; above 1 if targeted."""
    before = text[max(start - _WINDOW_CHARS, 0) : start]
    after = text[end : end + _WINDOW_CHARS]
    sentence = _SENTENCE_END_PATTERN.split(before)[-1].lower().replace("’", "'")
    preceding_words = _CUE_WORD_PATTERN.findall(sentence)[-_CUE_WINDOW_WORDS:]
    factor = 1.0
    for cue_words, cue_factor in _CUE_FACTORS:
        factor *= 1 if cue_words.isdisjoint(preceding_words) else cue_factor
    in_quotes = _OPENING_QUOTE_PATTERN.search(
        f"{before}x"
    ) and _CLOSING_QUOTE_PATTERN.match(f"x{after}")
    return (
        min(factor, 1) * _QUOTED_FACTOR
        if in_quotes or _QUOTED_LINE_PATTERN.search(before)
        else factor
    )


def _sum_discounted_weights(matches: list[TermMatch]) -> float:
    """Sum match weights in descending order, halving the multiplier for each repeat of a term."""
    term_counts, total = defaultdict(int), 0.0
    for match in sorted(matches, key=lambda match: -match.weight):
        total += match.weight * 0.5 ** term_counts[match.term]
        term_counts[match.term] += 1
    return total
