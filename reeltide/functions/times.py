"""Parsing and comparing review timestamps and release dates.

All timestamps are local and timezone-naive. Nothing here depends on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    when,
)

from reeltide.functions.text import WHITESPACE_PATTERN, strip_text
from reeltide.markers import HOURS_AGO

ONE_WEEK_DAYS = 7
TWO_WEEKS_DAYS = 14

# Accepted formats: "3시간전", "2023-11-02T9:05:00" and "2023. 11. 2. 9:05". Year 0 is invalid.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_PATTERN = "[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"
_ISO_DATE_PATTERN = f"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_DOTTED_DATE_PATTERN = rf"({_YEAR_PATTERN})\. ?([0-9]{{1,2}})\. ?([0-9]{{1,2}})\.?"
_RELATIVE_TIME_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}*([0-9]{{1,6}}){WHITESPACE_PATTERN}*{HOURS_AGO}"
)
_ABSOLUTE_TIME_PATTERN = rf"\A{WHITESPACE_PATTERN}*(?:{_DOTTED_DATE_PATTERN}(?: {_TIME_PATTERN})?|{_ISO_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?){WHITESPACE_PATTERN}*\z"
_COMPACT_DATE_PATTERN = rf"\A({_YEAR_PATTERN})([0-9]{{2}})([0-9]{{2}})\z"


def local_time_literal(text: str) -> Column:
    """Build a timestamp literal from an ISO string. Malformed input fails before any job starts."""
    return lit(datetime.fromisoformat(text).isoformat()).cast("timestamp_ntz")


def parse_review_time(raw_time: Column, crawl_time: Column) -> Column:
    """Parse a review timestamp: a date with an optional time, or N hours before the crawl.

    Returns null for other units, placeholders and invalid dates.
    """
    hours = regexp_extract(raw_time, _RELATIVE_TIME_PATTERN, 1).cast("int")
    iso_text = regexp_replace(
        strip_text(raw_time), rf"\A{_DOTTED_DATE_PATTERN}", "$1-$2-$3"
    )
    absolute_time = when(
        raw_time.rlike(_ABSOLUTE_TIME_PATTERN), iso_text.try_cast("timestamp_ntz")
    )
    return absolute_time.when(
        raw_time.rlike(_RELATIVE_TIME_PATTERN),
        crawl_time - make_dt_interval(hours=hours),
    )


def classify_time_format(raw_time: Column, review_time: Column) -> Column:
    """Classify the raw timestamp's format as ``relative``, ``absolute`` or ``unparsed``."""
    return (
        when(review_time.isNull(), "unparsed")
        .when(raw_time.contains(HOURS_AGO), "relative")
        .otherwise("absolute")
    )


def parse_release_date(value: Column) -> Column:
    """Parse a ``yyyyMMdd`` string or number. Returns null unless it is a valid eight-digit date."""
    text = value.cast("string")
    iso_text = regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    return when(text.rlike(_COMPACT_DATE_PATTERN), iso_text.try_cast("date"))


def release_cutoff(release_date: Column, days: int | Column = 0) -> Column:
    """Return 00:00 on the date ``days`` days after release."""
    return date_add(release_date, days).cast("timestamp_ntz")


def before_release(timestamp: Column, release_date: Column) -> Column:
    """Check whether the timestamp is before 00:00 on the release date."""
    return timestamp < release_cutoff(release_date)


def is_within_cutoff(timestamp: Column, release_date: Column, days: int) -> Column:
    """Check whether the timestamp is at or before 00:00 on the cutoff date; 00:01 is excluded."""
    return timestamp <= release_cutoff(release_date, days)


def is_in_opening_period(timestamp: Column, release_date: Column) -> Column:
    """Check whether the timestamp is in the two weeks after release, both bounds inclusive."""
    return timestamp.between(
        release_cutoff(release_date), release_cutoff(release_date, TWO_WEEKS_DAYS)
    )


def days_since_release(timestamp: Column, release_date: Column) -> Column:
    """Return the days since release, rounded down, so a time just before release gives -1."""
    return datediff(timestamp.cast("date"), release_date)


def ceil_to_date(timestamp: Column) -> Column:
    """Round the timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    return date_add((timestamp - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)


def to_day_slot(timestamp: Column) -> Column:
    """Bucket a timestamp into a slot: midnight is unchanged, any other time maps to noon that day.

    A slot compares with every cutoff exactly as the original timestamp does, so reviews can be
    pre-aggregated by slot before the catalog join.
    """
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return when(timestamp == midnight, midnight).otherwise(
        midnight + expr("INTERVAL 12 HOURS")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")
