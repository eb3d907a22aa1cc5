"""Array expressions that run in near-linear time in the document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from reeltide.functions.columns import evaluate_once


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of ``values`` in a logarithmic number of passes.

    Appending to an array inside ``aggregate`` would copy it for every element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)

        def combine_at_offset(value: Column, index: Column) -> Column:
            return when(
                index >= offset, combine(get(acc, index - offset), value)
            ).otherwise(value)

        return transform(acc, combine_at_offset)

    def scan(array: Column) -> Column:
        max_exponent = log2(size(array) + 1).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return evaluate_once(values, scan)


def count_covered_positions(starts: Column, width: Column) -> Column:
    """Count the positions covered by windows of ``width`` at ``starts``, which may be unsorted."""

    def sum_coverage(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, i: least(start - get(sorted_starts, i - 1), width),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return evaluate_once(sort_array(starts), sum_coverage)
