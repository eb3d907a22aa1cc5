"""Numeric parsing for scraped text, and statistics that return null when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    lit,
    nullif,
    regexp_extract,
    replace,
    stddev_pop,
    try_divide,
    when,
)

from reeltide.functions.text import WHITESPACE_PATTERN

_DECIMAL_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}*([+-]?[0-9]+(?:\.[0-9]+)?){WHITESPACE_PATTERN}*\z"
)


def parse_rating(raw_rating: Column) -> Column:
    """Parse a plain decimal with no range check; null for ``NaN``, ``9점`` and placeholders."""
    return nullif(
        regexp_extract(raw_rating.cast("string"), _DECIMAL_PATTERN, 1), lit("")
    ).cast("double")


def parse_count(text: Column, integer_type: str) -> Column:
    """Parse a count such as ``12,345``; null unless it is digits and commas and fits the type."""
    digits = replace(text, lit(","), lit(""))
    return when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast(integer_type))


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(F.abs(value) < float("inf"), value).otherwise(0.0)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def safe_stddev_pop(value: Column) -> Column:
    """Compute a group's population standard deviation; null if constant, to avoid float noise."""
    return when(F.min(value) < F.max(value), stddev_pop(value))


def safe_corr(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation of two non-null columns; null if either is constant."""
    return try_divide(covar_pop(x, y), safe_stddev_pop(x) * safe_stddev_pop(y))
