"""Detect personal data (PII) by its format and by its context.

Context-based detection uses bootstrapping (Agichtein and Gravano, "Snowball", 2000). Each candidate
identifier is an *instance*, and the one or two preceding words are its *patterns*. Seeds are
instances known to be PII. A pattern's confidence reflects the fraction of its distinct instances
that are trusted. High-confidence patterns propagate trust to their other instances, which may in
turn raise the confidence of further patterns. The graph covers the whole corpus and is scored with
joins and aggregations.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    transform,
    trim,
)

from reeltide.llm import spans
from reeltide.llm.frames import (
    ROW_KEY,
    pack_with_row_key,
    row_text,
    unpack_rows,
    join_findings,
    with_pushdown_barrier,
)
from reeltide.operators.joins import lookup_join
from reeltide.operators.sizing import spread
from reeltide.sources.scratch import RollingCheckpoint, materialize

DISCOVERED_KIND = "identifier"

# Documented formats of cloud access keys and code-hosting tokens, keyed by prefix.
_API_KEY_FORMATS = {"AKIA": "[A-Z0-9]{16}", "ghp_": "[A-Za-z0-9]{36}"}
_API_KEY_PATTERN = "|".join(
    prefix + suffix for prefix, suffix in _API_KEY_FORMATS.items()
)
# Alphanumeric tokens with single internal separators and at least one digit.
_IDENTIFIER_PATTERN = r"(?=[A-Za-z._/-]*+[0-9])[A-Za-z0-9]++(?:[._/-][A-Za-z0-9]++)*+"
_CANDIDATE_PATTERN = rf"(?<![\p{{L}}0-9._/-])(?:{_API_KEY_PATTERN}|{_IDENTIFIER_PATTERN})(?![\p{{L}}0-9])"
# Decimals, versions, dates and year ranges, which are not treated as PII.
_VERSION_OR_DATE_PATTERN = (
    r"^(?:v?\d++(?:\.\d++)++|\d{1,4}[/-]\d\d?[/-]\d{1,4}|\d{4}[/-]\d\d(?:\d\d)?)$"
)
# Any value assigned to one of these names is treated as a credential.
_CREDENTIAL_CONTEXT_PATTERN = r"(?i)(?:password|passwd|pwd|secret|token|(?:api|access)[ _-]?key)[\"']?\s*[=:][\s\"']*$"
_MIN_CANDIDATE_LENGTH = 6


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control trust propagation from the seeds.

    A pattern needs at least ``least_support`` trusted instances and a confidence of at least
    ``least_confidence``, where confidence is ``sum(trusted scores) / (total instances + 1)``. A
    discovered instance scores ``decay`` times its best pattern's confidence, so scores decay over
    the ``iterations`` to prevent semantic drift.
    """

    iterations: int = 3
    least_support: int = 3
    least_confidence: float = 0.6
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Detect PII and add the ``spans`` and ``redacted_text`` columns.

    Spans are ordered by kind (email, ip, card, phone, identifier), then by start offset. Structured
    PII and credentials are always seeds, and ``seeds`` may supply more in a ``value`` column. Each
    mention of a seed or discovered value outside a structured PII span is an ``identifier``.

    Null and empty texts have no spans and are left unchanged. Long texts are not truncated.
    Duplicate rows get the same spans and add no weight to a pattern. The confidence threshold is
    inclusive. Other columns pass through unless they collide with an output column. Empty input
    gives empty output.
    """
    mentions = materialize(_extract_mentions(pack_with_row_key(spread(docs))))
    seed_values = mentions.filter("is_seed").select("value")
    if seeds is not None:
        seed_values = seed_values.unionByName(seeds.select(col("value").cast("string")))
    edges = mentions.select("value", explode("patterns").alias("pattern")).distinct()
    trusted_df = bootstrap_trusted_instances(materialize(edges), seed_values, bootstrap)

    candidates = mentions.filter(col("span.kind") == DISCOVERED_KIND).select(
        *ROW_KEY, "span", "value"
    )
    matches_by_row = lookup_join(candidates, trusted_df, ["value"]).groupBy(*ROW_KEY)
    findings = materialize(
        matches_by_row.agg(sort_array(collect_set("span")).alias("discovered"))
    )

    structured_spans = transform(spans.find_structured_pii(row_text()), spans.as_span)
    all_spans = concat(structured_spans, coalesce("discovered", array()))
    return unpack_rows(
        with_pushdown_barrier(
            join_findings(pack_with_row_key(spread(docs)), findings), "spans", all_spans
        ),
        spans=col("spans"),
        redacted_text=spans.redact(col("row.text").cast("string"), col("spans")),
    )


def bootstrap_trusted_instances(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return a ``score`` per seed or discovered ``value``, given distinct ``pattern`` edges."""
    checkpoint = RollingCheckpoint()
    trusted_df = checkpoint.store(seeds.distinct().withColumn("score", lit(1.0)))
    for _ in range(bootstrap.iterations):
        edges_by_pattern = lookup_join(edges, trusted_df, ["value"], "left").groupBy(
            "pattern"
        )
        pattern_stats = edges_by_pattern.agg(
            count("score").alias("support"),
            F.round(F.sum("score") / (count("*") + 1), 9).alias("confidence"),
        )
        reliable_patterns = pattern_stats.filter(
            (col("support") >= bootstrap.least_support)
            & (col("confidence") >= bootstrap.least_confidence)
        )
        propagated_scores = lookup_join(edges, reliable_patterns, ["pattern"]).select(
            "value", (col("confidence") * bootstrap.decay).alias("score")
        )
        max_scores = (
            trusted_df.unionByName(propagated_scores)
            .groupBy("value")
            .agg(F.max("score").alias("score"))
        )
        trusted_df = checkpoint.store(max_scores)
    return trusted_df


def _extract_mentions(packed_df: DataFrame) -> DataFrame:
    """Return one row per structured PII span or candidate, excluding nested spans."""

    def is_candidate(value: Column) -> Column:
        return (length(value) >= _MIN_CANDIDATE_LENGTH) & ~value.rlike(
            _VERSION_OR_DATE_PATTERN
        )

    text = row_text()
    candidates = spans.find_pattern_mentions(
        text, DISCOVERED_KIND, _CANDIDATE_PATTERN, is_candidate
    )
    entries = spans.with_running_max_end(
        concat(spans.find_structured_pii(text), candidates)
    )
    marker_checks = map(text.contains, ["@", *_API_KEY_FORMATS])
    prefiltered_df = packed_df.filter(reduce(or_, marker_checks, spans.has_digit(text)))
    exploded_df = prefiltered_df.select(*ROW_KEY, inline(entries))
    left_context = col("span.before")
    is_credential = left_context.rlike(_CREDENTIAL_CONTEXT_PATTERN) | col(
        "span.value"
    ).rlike(f"^(?:{_API_KEY_PATTERN})$")
    return exploded_df.filter(col("span.end") > col("reach")).select(
        *ROW_KEY,
        "span.value",
        ((col("span.kind") != DISCOVERED_KIND) | is_credential).alias("is_seed"),
        _extract_context_patterns(left_context).alias("patterns"),
        spans.as_span(col("span")).alias("span"),
    )


def _extract_context_patterns(left_context: Column) -> Column:
    """Return the last word and last two words of the context, including trailing punctuation."""
    normalized = trim(regexp_replace(lower(left_context), r"\s+", " "))
    suffixes = [
        regexp_extract(normalized, rf"(?:\p{{L}}++\P{{L}}*+){{{n}}}$", 0)
        for n in (1, 2)
    ]
    return array_remove(array(*suffixes), "")
