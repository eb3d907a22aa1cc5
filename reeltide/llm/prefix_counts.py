"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So among the
pieces that end at a position, exactly one can follow the last piece of the preceding prefix, and

    count[end] = count[end - length of that piece] + 1.

Texts are split into chunks at boundaries that no piece can span. Each distinct chunk in a batch is
solved once, and the computation is vectorized across chunks, one character position at a time.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from reeltide.llm.words import counts_to_offsets, concat_ranges

SPACE_MARKER = "▁"

# No piece contains this character, so it stops the model's leading space merging with the text.
_BOUNDARY_SENTINEL = "\U0010ffff"
_CODE_POINT_BITS = 21
_MIN_VECTORIZED_CHUNKS = 16
_MAX_CACHED_PAIRS = 2**21
_PROBE_TEXT = "  Prefixes of  unpredictable ﬁne\ttexts:\n naïve 한국어 ☃🜁 1234 <s> internationalization  "


class PrefixCounter:
    """Prefix token counter for a SentencePiece BPE model with byte fallback and no normalization.

    Pieces are referenced by id. The first id past the vocabulary is a sentinel for both the start
    of a chunk and any out-of-vocabulary character, which costs one token per UTF-8 byte.
    """

    def __init__(self, model: bytes) -> None:
        self._library = tokenizer = SentencePieceProcessor(model_proto=model)
        self._none = len(tokenizer)
        self._texts = np.array(
            [*tokenizer.id_to_piece(list(range(self._none))), ""], object
        )
        special_checks = (
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_byte,
            tokenizer.is_unused,
        )
        vocab = {
            self._texts[n]: n
            for n in range(self._none)
            if not any(f(n) for f in special_checks)
        }

        def find_longest_suffix(text: str) -> int:
            return next(
                (vocab[text[n:]] for n in range(1, len(text)) if text[n:] in vocab),
                self._none,
            )

        self._lengths = np.array([len(text) or 1 for text in self._texts])
        self._shorter = np.array([find_longest_suffix(text) for text in self._texts])
        prefixes = sorted({text[:n] for text in vocab for n in range(len(text) + 1)})
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        # Trie of pieces: a node's id is the position of its (parent, code point) key in this index.
        edges = [
            nodes[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
        self._trie = pd.Index([-1, *edges])
        self._node_pieces = np.array([vocab.get(prefix, -1) for prefix in nodes])
        self._pairs: dict[int, bool] = {}
        self._fence_tokens = len(tokenizer.encode(_BOUNDARY_SENTINEL))

        expected = [
            len(tokenizer.encode(_PROBE_TEXT[:n])) for n in range(len(_PROBE_TEXT) + 1)
        ]
        has_multiword_pieces = any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in vocab
        )
        if has_multiword_pieces or self.count(pa.array([_PROBE_TEXT])).to_pylist() != [
            expected
        ]:
            raise ValueError(
                "the model must be unnormalised BPE on words, with byte fallback"
            )

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return the token counts of the first 0, 1, 2, ... code points of each non-null text."""
        # The model prepends a space to each text. A chunk is a word plus all its leading spaces.
        space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
        padded_texts = pc.binary_join_element_wise(
            empty, pc.replace_substring(texts, SPACE_MARKER, " "), space
        )
        chunks = _split_into_chunks(padded_texts).dictionary_encode()
        sizes = pc.utf8_length(chunks.dictionary).to_numpy().astype(np.int64)
        joined = "".join(chunks.dictionary.to_numpy(zero_copy_only=False)).replace(
            " ", SPACE_MARKER
        )
        deltas = self._steps(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), counts_to_offsets(sizes)
        )

        chunk_ids = chunks.indices.to_numpy()
        counts = np.cumsum(
            deltas[
                concat_ranges(counts_to_offsets(sizes)[chunk_ids], sizes[chunk_ids])
            ],
            dtype=np.int32,
        )
        offsets = counts_to_offsets(pc.utf8_length(padded_texts).to_numpy())
        counts[offsets[1] :] -= np.repeat(
            counts[offsets[1:-1] - 1], np.diff(offsets)[1:]
        )
        counts[offsets[:-1]] = 0
        return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)

    def _steps(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count delta for each character of the chunks at ``offsets``."""
        last_piece = self._longest_pieces(code_points, offsets)
        counts = np.zeros(len(code_points), np.int64)
        utf8_lengths = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, side="right"
        )
        costs = np.where(last_piece == self._none, utf8_lengths, 1)
        starts = offsets[:-1]
        stops = offsets[1:]
        depth = 0
        while len(starts) >= _MIN_VECTORIZED_CHUNKS:
            pos = starts + depth
            while len(pos):
                lengths = self._lengths[last_piece[pos]]
                has_prev = lengths <= depth
                prev_pos = pos - lengths
                counts[pos] = counts[prev_pos] * has_prev + costs[pos]
                pos = pos[
                    ~self._may_follow(
                        np.where(has_prev, last_piece[prev_pos], self._none),
                        last_piece[pos],
                    )
                ]
                last_piece[pos] = self._shorter[last_piece[pos]]
            depth += 1
            unfinished = starts + depth < stops
            starts = starts[unfinished]
            stops = stops[unfinished]
        # Finish the few longest chunks in a scalar loop, where vectorizing isn't worth the overhead.
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
            for pos in range(start + depth, stop):
                while True:
                    prev_pos = pos - self._lengths[last_piece[pos]]
                    left = last_piece[prev_pos] if prev_pos >= start else self._none
                    if self._is_encoding(int(left << 32 | last_piece[pos])):
                        break
                    last_piece[pos] = self._shorter[last_piece[pos]]
                counts[pos] = counts[prev_pos] * (prev_pos >= start) + costs[pos]
        deltas = np.diff(counts, prepend=0)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return deltas.astype(np.int16)

    def _longest_pieces(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Find the longest piece ending at each character by walking the trie from every start."""
        longest = np.full(len(code_points), self._none)
        has_next = np.ones(len(code_points), bool)
        has_next[offsets[1:] - 1] = False
        pos = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        while len(pos):
            nodes = np.maximum(
                self._trie.get_indexer(nodes << _CODE_POINT_BITS | code_points[pos]), 0
            )
            pieces = self._node_pieces[nodes]
            longest[pos[pieces >= 0]] = pieces[pieces >= 0]
            active = np.flatnonzero((nodes > 0) & has_next[pos])
            pos, nodes = pos[active] + 1, nodes[active]
        return longest

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes, unique_pairs = pd.factorize(left << 32 | right)
        return np.fromiter(
            map(self._is_encoding, unique_pairs.tolist()), bool, len(unique_pairs)
        )[codes]

    def _is_encoding(self, pair: int) -> bool:
        """Check whether two pieces, packed as 32-bit ids, are the encoding of their joined text."""
        if (cached := self._pairs.get(pair)) is not None:
            return cached
        if len(self._pairs) >= _MAX_CACHED_PAIRS:
            self._pairs.clear()
        left, right = divmod(pair, 2**32)
        text = _BOUNDARY_SENTINEL + self._texts[left] + self._texts[right]
        encoded = self._library.encode(text)[self._fence_tokens :]
        pieces = [right] if left == self._none else [left, right]
        return self._pairs.setdefault(pair, right == self._none or encoded == pieces)


def _split_into_chunks(padded_texts: pa.Array) -> pa.Array:
    """Split space-prefixed texts before each run of spaces, without copying the data."""
    _, offsets, content = padded_texts.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(padded_texts) + 1)
    is_space = np.frombuffer(content, np.uint8, offsets[-1]) == ord(" ")
    is_boundary = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), content
    )
