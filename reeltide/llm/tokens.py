"""Prefix token counts for truncation and token budgeting without re-tokenizing.

``with_prefix_tokens`` precomputes the token count of every prefix. The other helpers are native
Spark expressions on that column. Each prefix is counted as if encoded on its own, so its count can
differ from slicing the full text's tokens, and can decrease when a character completes a long
piece.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from reeltide.llm.frames import with_text_results
from reeltide.llm.prefix_counts import PrefixCounter
from reeltide.operators.sizing import spread

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is tokenized once per slice, so larger slices than usual are more efficient.
_SLICE_BYTES = 2**22


def with_prefix_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``prefix_tokens``, whose element ``n`` is the token count of the first ``n`` code points.

    ``model_path`` is a SentencePiece BPE model and defaults to ``DEFAULT_MODEL`` in
    ``$TOKENIZER_DIR``. The model is serialized with the tasks, and nothing is shuffled. BOS and EOS
    tokens are not counted, and special token strings are treated as ordinary text.

    Null and empty texts give ``[0]``, long texts are not truncated, and duplicate rows get the same
    counts. Other columns pass through unless they collide with the output column, and empty input
    gives empty output.
    """
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    counter = PrefixCounter(path.read_bytes())
    return with_text_results(
        spread(docs),
        "prefix_tokens array<int>",
        lambda texts: [counter.count(texts)],
        _SLICE_BYTES,
    )


def total_token_count(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return element_at(prefix_tokens, -1).cast("bigint")


def prefix_token_count(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points."""
    return get(prefix_tokens, least(lit(n_chars), size(prefix_tokens) - 1)).cast(
        "bigint"
    )


def max_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = transform(prefix_tokens, lambda count, n: when(count <= budget, n))
    full_length = when(
        total_token_count(prefix_tokens) <= budget, size(prefix_tokens) - 1
    )
    return full_length.otherwise(array_max(valid_lengths))


def truncate_to_token_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return left(text, max_prefix_length(prefix_tokens, budget))
