"""Prefilter a join with a Bloom filter to avoid shuffling wide rows whose key can't match.

The lookup keys are added to a blocked Bloom filter (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007) of at most 2**20 64-bit words, so the broadcast size is
bounded regardless of the key count. Beyond about ten million keys the false positive rate rises,
which affects performance but not correctness.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

_BLOOM_FILTER_WORDS = 2**20
_BIT_OFFSETS = (20, 26, 32)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup`` and rows whose key definitely isn't.

    The keys must have the same types on both sides. ``df`` is not shuffled.
    """
    key_hash = col("_code")
    word_index = key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    mask = _bloom_bit_mask(key_hash)
    bloom_filter = (
        lookup.select(xxhash64(*keys).alias("_code"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    hashed = df.withColumn("_code", xxhash64(*keys))
    probed = hashed.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(c).drop("_code", "_word", "_bits")
        for c in (may_match, ~may_match)
    )
    return candidates, unmatched


def _bloom_bit_mask(key_hash: Column) -> Column:
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    bits = (call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
