"""Tokenization on ASCII whitespace, and hashing of word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an ordered array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


class Words(NamedTuple):
    """A flat array of words from multiple texts, where text ``i`` starts at ``offsets[i]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split non-null texts using the same rules as ``split_words``."""
        tokens = pc.ascii_split_whitespace(texts)
        values = tokens.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_word),
            counts_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, num_hashes: int = 1) -> np.ndarray:
        """Return one or two rows of independent 64-bit hashes, with one column per word."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocabulary)), "<u8"
        )
        return (
            digests.reshape(-1, 2)
            .T[:num_hashes]
            .take(encoded.indices.to_numpy(), axis=1)
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values by repeatedly doubling shorter windows."""
    for shift in doubling_shifts(width):
        hashes = mix64(hashes[:-shift] * np.uint64(0x9E3779B97F4A7C15) + hashes[shift:])
    return hashes


def doubling_shifts(width: int) -> list[int]:
    """Return the successive shifts at which to merge windows to grow them from 1 to ``width``."""
    return [min(2**step, width - 2**step) for step in range((width - 1).bit_length())]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
