"""Helpers for referencing and reusing columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks from a CSV header."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression inside an array lambda is re-evaluated for every element, which makes processing
    long texts quadratic. Binding it to a lambda variable avoids this.
    """
    return transform(array(value), lambda x: func(x))[0]
