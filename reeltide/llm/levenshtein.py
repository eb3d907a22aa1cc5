"""Fuzzy matching of words against a lexicon by edit distance, using a single finite automaton.

The NFA is the product of the lexicon's trie and a Levenshtein automaton (Schulz and Mihov, 2002):
each position pairs a trie node with the number of edits needed to reach it. Subset construction
converts it to a DFA once, so matching costs one table lookup per character for any lexicon size.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

_CODE_POINT_BITS = 21
_DEAD, _START = 0, 1


class Term(NamedTuple):
    """A lexicon entry matched within ``max_edits`` edits. A stem also matches with any suffix."""

    text: str
    max_edits: int = 0
    is_stem: bool = False


@dataclass(eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    budget: int = 0
    terms: list[int] = field(default_factory=list)
    ending: "_Node | None" = None


_NfaState = frozenset[tuple[_Node, int]]


class LevenshteinAutomaton:
    """Matches each word to its closest term, preferring fewer edits, then non-stems, then longer terms."""

    def __init__(self, terms: Sequence[Term]) -> None:
        states = [frozenset(), _epsilon_closure([(_trie(terms), 0)])]
        state_ids = {state: state_id for state_id, state in enumerate(states)}

        def get_or_add_next_state(state: _NfaState, char: str | None) -> int:
            next_state = _epsilon_closure(_iter_transitions(state, char))
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            return state_ids[next_state]

        transitions = {np.iinfo(np.int64).max: _DEAD}
        default_targets = []
        for state_id, state in enumerate(states):
            default_targets.append(get_or_add_next_state(state, None))
            for char in sorted({char for node, _ in state for char in node.children}):
                transitions[state_id << _CODE_POINT_BITS | ord(char)] = (
                    get_or_add_next_state(state, char)
                )
        self._keys, self._targets = np.array(sorted(transitions.items())).T.copy()
        self._otherwise = np.array(default_targets)
        self._accepted = np.array([_find_best_match(state, terms) for state in states])

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match words given as code point spans, returning matched word indices, term indices and edit counts."""
        final_states = np.full(len(starts), _DEAD)
        active = np.flatnonzero(starts < stops)
        offsets = starts[active]
        states = np.full(len(active), _START)
        while len(active):
            keys = states << _CODE_POINT_BITS | code_points[offsets]
            key_indices = np.searchsorted(self._keys, keys)
            has_transition = self._keys[key_indices] == keys
            states = np.where(
                has_transition, self._targets[key_indices], self._otherwise[states]
            )
            offsets = offsets + 1
            is_finished = offsets == stops[active]
            final_states[active[is_finished]] = states[is_finished]
            remaining = np.flatnonzero(~is_finished & (states != _DEAD))
            active = active[remaining]
            offsets = offsets[remaining]
            states = states[remaining]
        matched_indices = np.flatnonzero(self._accepted[final_states, 0] >= 0)
        return matched_indices, *self._accepted[final_states[matched_indices]].T


def _trie(terms: Sequence[Term]) -> _Node:
    root = _Node(budget=max((term.max_edits for term in terms), default=0))
    for term_index, term in enumerate(terms):
        node = root
        for char in term.text:
            node = node.children.setdefault(char, _Node())
            node.budget = max(node.budget, term.max_edits)
        if term.is_stem:
            node.ending = node.ending or _Node()
            node = node.ending
            node.ending = node
            node.budget = max(node.budget, term.max_edits)
        node.terms.append(term_index)
    return root


def _iter_transitions(
    state: _NfaState, char: str | None
) -> Iterator[tuple[_Node, int]]:
    """Yield the positions reached by consuming ``char`` as a match, substitution, insertion or suffix."""
    for node, edits in state:
        yield node, edits + (node.ending is not node)
        if edits < node.budget:
            yield from ((child, edits + 1) for child in node.children.values())
        if char in node.children:
            yield node.children[char], edits


def _epsilon_closure(positions: Iterable[tuple[_Node, int]]) -> _NfaState:
    """Expand positions through deletions and stem suffix transitions, keeping those within the edit budget."""
    min_edits, pending = {}, list(positions)
    while pending:
        node, edits = pending.pop()
        if edits < min_edits.get(node, node.budget + 1):
            min_edits[node] = edits
            if edits < node.budget:
                pending += [(child, edits + 1) for child in node.children.values()]
            if node.ending:
                pending.append((node.ending, edits))
    return frozenset(min_edits.items())


def _find_best_match(state: _NfaState, terms: Sequence[Term]) -> tuple[int, int]:
    matches = [
        (edits, terms[i].is_stem, -len(terms[i].text), i)
        for node, edits in state
        for i in node.terms
        if edits <= terms[i].max_edits
    ]
    edits, *_, term_index = min(matches, default=(0, -1))
    return term_index, edits
