"""Exact substring deduplication across a corpus, with a count-min sketch prefilter.

1. Sketch the windows of each partition. The merged sketch gives an upper bound on their counts.
2. Group only the candidate duplicates by a 128-bit fingerprint to get exact counts.
3. Remove the words covered by confirmed duplicate windows.

A window's key in the sketch is its *anchor*: the word n-gram inside it with the minimum hash
(Schleimer et al., "Winnowing", 2003). Identical windows have the same anchor at the same offset,
so an anchor occurs at least as often as any of its windows and there are no false negatives.
Adjacent windows usually share an anchor, so about a dozen of them cost one update and one lookup.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, struct
from pyspark.sql.types import StructType

from reeltide.llm.count_min import CountMin
from reeltide.llm.frames import (
    ROW_KEY,
    pack_with_row_key,
    iter_text_slices,
    unpack_rows,
)
from reeltide.llm.words import (
    Words,
    doubling_shifts,
    counts_to_offsets,
    concat_ranges,
    window_hashes,
)
from reeltide.operators.sizing import spread
from reeltide.sources.scratch import RollingCheckpoint

_LOCATION_SCHEMA = "id_hash bigint, text_hash bigint, start int"
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    anchor_words: int = 12,
    sketch_depth: int = 2,
    cells_per_item: float = 16,
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by one space.

    A word is removed if it is part of ``window`` consecutive words that also occur elsewhere, in
    the same document or another. All occurrences are removed, so no tie-breaking is needed. The
    other arguments affect only performance.

    Null, empty and short texts have no windows, so nothing is removed from them. Duplicate rows
    count as repeats regardless of id and have all their words removed. Long texts are not
    truncated, other columns pass through unless they collide with an output column, and empty
    input gives empty output.
    """
    if window < 1 or anchor_words < 1:
        raise ValueError("window and anchor_words must be positive")
    keyed_docs = pack_with_row_key(spread(docs))
    candidates = find_candidate_runs(
        keyed_docs, window, min(anchor_words, window), sketch_depth, cells_per_item
    )
    # Both passes below reuse this join, so the texts are shuffled only once.
    with_candidates = keyed_docs.join(candidates.hint("shuffle_hash"), ROW_KEY, "left")
    false_positives = _find_false_positives(with_candidates, window)
    verified = with_candidates.join(
        false_positives.hint("shuffle_hash"), ROW_KEY, "left"
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            yield _remove_duplicate_spans(batch, Words.split(texts), window)

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    deduped = verified.mapInArrow(
        remove_spans, StructType([verified.schema["row"], *result_schema])
    )
    return unpack_rows(deduped, **{name: col(name) for name in result_schema.names})


def find_candidate_runs(
    keyed_docs: DataFrame,
    window: int,
    anchor_words: int,
    sketch_depth: int,
    cells_per_item: float,
) -> DataFrame:
    """Return each document's ``runs`` of consecutive windows that are candidate duplicates."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            yield _build_anchored_runs(batch, Words.split(texts), window, anchor_words)

    checkpoint = RollingCheckpoint()
    schema = f"{_LOCATION_SCHEMA}, windows int, item bigint, repeats_nearby boolean"
    runs = checkpoint.store(keyed_docs.mapInArrow(find_runs, schema))
    sketch = CountMin.sized_for(runs.count(), sketch_depth, cells_per_item)
    # Skip the lookup for anchors that repeat within a slice, so hot keys don't overload a shard.
    local_repeats = runs.filter("repeats_nearby")
    lookup_runs = runs.filter("not repeats_nearby")
    estimated = sketch.with_estimates(lookup_runs, sketch.partition_sketches(runs))
    candidates = local_repeats.unionByName(
        estimated.filter(col("estimate") > 1).drop("estimate")
    )
    doc_runs = collect_set(struct("start", "windows")).alias("runs")
    return checkpoint.store(candidates.groupBy(*ROW_KEY).agg(doc_runs))


def _find_false_positives(with_candidates: DataFrame, window: int) -> DataFrame:
    """Return each document's candidate windows that occur only once in the corpus.

    Listing these instead of the true duplicates takes one aggregation and no join, so a very
    frequent passage is reduced to one row per task before the shuffle.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(
            b.filter(b["runs"].is_valid()) for b in batches
        ):
            words = Words.split(texts)
            starts = _candidate_window_starts(batch, words)
            high, low = (
                window_hashes(h, window)[starts].view(np.int64) for h in words.hashes(2)
            )
            yield pa.record_batch(
                {
                    **_to_document_positions(batch, words, starts),
                    "high": high,
                    "low": low,
                }
            )

    windows = with_candidates.mapInArrow(
        fingerprint, f"{_LOCATION_SCHEMA}, high bigint, low bigint"
    )
    window_counts = windows.groupBy("high", "low").agg(
        count("*").alias("times"),
        *[F.min(name).alias(name) for name in (*ROW_KEY, "start")],
    )
    unique_windows = window_counts.filter(col("times") == 1)
    return unique_windows.groupBy(*ROW_KEY).agg(collect_list("start").alias("cleared"))


def _build_anchored_runs(
    batch: pa.RecordBatch, words: Words, window: int, anchor_words: int
) -> pa.RecordBatch:
    ngram_hashes = window_hashes(words.hashes()[0], anchor_words)
    # Pack the position into the low 32 bits, so a window's minimum locates its leftmost min hash.
    position_mask = np.uint64(2**32 - 1)
    rolling_min = (ngram_hashes & ~position_mask) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    for shift in doubling_shifts(window - anchor_words + 1):
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))
    anchor_positions = (rolling_min[starts] & position_mask).astype(np.int64)
    run_offsets = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    anchors = ngram_hashes[anchor_positions[run_offsets]].view(np.int64)
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    return pa.record_batch(
        {
            **_to_document_positions(batch, words, starts[run_offsets]),
            "windows": np.diff(run_offsets, append=len(starts)).astype(np.int32),
            "item": anchors,
            "repeats_nearby": counts[inverse] > 1,
        }
    )


def _to_document_positions(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict:
    """Convert slice-relative word positions to document keys and document-relative positions."""
    doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    keys = {name: batch[name].take(doc_indices) for name in ROW_KEY}
    return {**keys, "start": (starts - words.offsets[doc_indices]).astype(np.int32)}


def _candidate_window_starts(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    starts, run_lengths = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    return concat_ranges(
        _parent_word_offsets(batch["runs"], words) + starts, run_lengths
    )


def _parent_word_offsets(lists: pa.Array, words: Words) -> np.ndarray:
    return np.repeat(
        words.offsets[:-1], pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _remove_duplicate_spans(
    batch: pa.RecordBatch, words: Words, window: int
) -> pa.RecordBatch:
    padded_mask = np.zeros(window - 1 + len(words.values), bool)
    is_duplicate_start = padded_mask[window - 1 :]
    is_duplicate_start[_candidate_window_starts(batch, words)] = True
    false_positives = batch["cleared"]
    is_duplicate_start[
        _parent_word_offsets(false_positives, words)
        + false_positives.flatten().to_numpy()
    ] = False
    prefix_sums = counts_to_offsets(padded_mask)
    keep_mask = prefix_sums[window:] == prefix_sums[: len(words.values)]
    offsets = counts_to_offsets(keep_mask)[words.offsets]
    kept_words = pa.LargeListArray.from_arrays(
        offsets, words.values.filter(keep_mask).cast(pa.string())
    )
    return pa.record_batch(
        {
            "row": batch["row"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(offsets),
            "kept_text": pc.binary_join(kept_words, " "),
        }
    )
