"""Word shingling, MinHash and Jaccard similarity for a bounded batch of texts within one task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltide.llm.words import (
    Words,
    counts_to_offsets,
    concat_ranges,
    mix64,
    window_hashes,
)

_MAX_MATRIX_CELLS = 2**22


class Shingles(NamedTuple):
    """Shingle hashes for a batch of texts, including duplicates; text ``i`` has ``counts[i]``."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Hash every window of ``width`` lowercased words. A shorter text yields one shingle."""
        words = Words.split(pc.utf8_lower(texts))
        lengths = np.maximum(words.counts, width)
        starts = counts_to_offsets(lengths)[:-1]
        counts = lengths - width + 1
        padded = np.zeros(lengths.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()[0]
        return cls(window_hashes(padded, width)[concat_ranges(starts, counts)], counts)

    def samples(self, n_permutations: int) -> np.ndarray:
        """Return a MinHash signature of length ``n_permutations`` for each text.

        Two signatures match at a position with probability equal to the texts' Jaccard similarity.
        """
        starts = counts_to_offsets(self.counts)[:-1]
        multipliers = mix64(
            np.arange(1, n_permutations + 1, dtype=np.uint64)
        ) | np.uint64(1)
        min_hashes = [
            np.minimum.reduceat(self.hashes * multiplier, starts)
            for multiplier in multipliers
        ]
        return mix64(np.stack(min_hashes, axis=1))

    def similarities(self) -> np.ndarray:
        """Return the exact pairwise Jaccard similarity matrix, with 0 on the diagonal."""
        n_texts = len(self.counts)
        _, shingle_ids = np.unique(self.hashes, return_inverse=True)
        entries = np.sort(
            shingle_ids * n_texts + np.repeat(np.arange(n_texts), self.counts)
        )
        shingle_ids, text_ids = np.divmod(
            entries[np.diff(entries, prepend=-1) > 0], n_texts
        )
        set_sizes = np.bincount(text_ids, minlength=n_texts)

        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        text_ids = text_ids[is_shared]
        columns = np.cumsum(np.diff(shingle_ids[is_shared], prepend=-1) > 0) - 1
        intersections = np.zeros((n_texts, n_texts))
        block_width = _MAX_MATRIX_CELLS // n_texts + 1
        for block_start in range(0, columns.max(initial=-1) + 1, block_width):
            block = slice(
                *np.searchsorted(columns, [block_start, block_start + block_width])
            )
            incidence = np.zeros(
                (n_texts, columns[block][-1] - block_start + 1), np.float32
            )
            incidence[text_ids[block], columns[block] - block_start] = 1
            intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, 0)
        return intersections / (set_sizes[:, None] + set_sizes - intersections)


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
