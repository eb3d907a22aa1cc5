"""Detect and redact spans of structured personal data (PII) using native Spark expressions.

A span has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. The patterns
use possessive quantifiers and only match from the start of a run of their characters. This leaves
the matches unchanged, but keeps matching linear and avoids stack overflows on very long runs of
letters or digits.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    concat,
    flatten,
    forall,
    format_string,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from reeltide.functions.columns import evaluate_once
from reeltide.llm.arrays import prefix_scan

_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

_CONTEXT_CHARS = 48


def find_structured_pii(text: Column) -> Column:
    """Return mentions of email addresses, IPv4 addresses, card and phone numbers, ordered by kind.

    Matches of each kind are leftmost and non-overlapping. Those that fail validation are dropped.
    """
    emails = when(
        text.contains("@"),
        find_pattern_mentions(text, "email", _EMAIL_PATTERN, lambda _: lit(True)),
    )
    numbers = concat(
        find_pattern_mentions(text, "ip", _IP_PATTERN, _has_valid_octets),
        find_pattern_mentions(
            text,
            "card",
            _CARD_PATTERN,
            lambda value: evaluate_once(_extract_digits(value), _is_valid_card_number),
        ),
        find_pattern_mentions(
            text,
            "phone",
            _PHONE_PATTERN,
            lambda value: length(_extract_digits(value)).between(8, 15),
        ),
    )
    return flatten(array_compact(array(emails, when(has_digit(text), numbers))))


def has_digit(text: Column) -> Column:
    """Check for a digit, as a cheap prefilter that lets most texts skip the numeric patterns."""
    return text.rlike("[0-9]")


def find_pattern_mentions(
    text: Column, kind: str, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return a span for each valid match, with its ``value`` and left context (``before``)."""

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )

        def build_mention(end: Column, i: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
            )

        return transform(
            prefix_scan(segment_lengths, lambda a, b: a + b), build_mention
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    gaps = split(text, pattern)
    mentions = evaluate_once(
        struct(values.alias("values"), gaps.alias("gaps")), locate_matches
    )
    return F.filter(mentions, lambda mention: is_valid(mention["value"]))


def as_span(mention: Column) -> Column:
    """Convert a mention to a span by dropping its value and context."""
    return struct(*[mention[name].alias(name) for name in ("kind", "start", "end")])


def with_running_max_end(spans: Column) -> Column:
    """Sort by start, longest first, pairing each ``span`` with the max prior end (``reach``)."""

    def add_sort_key(span: Column, i: Column) -> Column:
        sort_key = array(span["start"], -span["end"], i)
        return struct(sort_key.alias("order"), span.alias("span"))

    def add_max_end(sorted_spans: Column) -> Column:
        prev_ends = transform(
            sorted_spans, lambda _, i: zeroifnull(get(sorted_spans, i - 1)["end"])
        )
        return zip_with(
            sorted_spans,
            prefix_scan(prev_ends, greatest),
            lambda span, max_end: struct(span.alias("span"), max_end.alias("reach")),
        )

    return evaluate_once(
        sort_array(transform(spans, add_sort_key))["span"], add_max_end
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""

    def replace_spans(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(entry: Column) -> Column:
            span, max_end = entry["span"], entry["reach"]
            tag = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= max_end,
                concat(slice_text(max_end, span["start"]), tag),
            )

        trailing_text = slice_text(array_max(spans["end"]), size(characters))
        return concat(
            array_join(transform(with_running_max_end(spans), build_segment), ""),
            trailing_text,
        )

    # Use a character array for random access, since substring scans from the start of the text.
    return when(
        size(spans) > 0, evaluate_once(split(text, ""), replace_spans)
    ).otherwise(text)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_valid_card_number(digits: Column) -> Column:
    """Check that the number has 16 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (i % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), apply_luhn_weight)
    checksum = aggregate(values, lit(0), lambda acc, value: acc + value)
    return when(length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)
