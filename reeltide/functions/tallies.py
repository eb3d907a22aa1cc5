"""Tallies: partial aggregates (counts and sums) of reviews from which means are derived.

Unlike means, tallies are additive. They can be pre-aggregated by film and day, then joined,
windowed, stored and retracted without rescanning the reviews.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide, when, zeroifnull

# SQL expressions for one typed review's contribution to each tally.
_TALLY_EXPRESSIONS = {
    "reviews": "1",
    "rated": "int(rating IS NOT NULL)",
    "rating_sum": "coalesce(rating, 0)",
    "positive": "int(polarity = 1)",
    "negative": "int(polarity = -1)",
}
TALLY_COLUMNS = tuple(_TALLY_EXPRESSIONS)


def build_tally_aggregates(signed: bool = False) -> list[Column]:
    """Build aggregates over typed reviews. If ``signed``, rows with ``sign`` -1 are retractions."""
    weight = "sign" if signed else "1"
    return [
        expr(f"sum({weight} * {expression}) AS {name}")
        for name, expression in _TALLY_EXPRESSIONS.items()
    ]


def sum_tallies(column_names: Iterable[str] = TALLY_COLUMNS) -> list[Column]:
    """Build aggregates that sum each tally column, preserving its name."""
    return [expr(f"sum({name}) AS {name}") for name in column_names]


def merge_rating_tallies(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-``rating`` tallies by ``keys``, recomputing rating sums from the counts.

    Retractable tallies are stored per rating because counts cancel exactly. In a floating-point
    sum, a huge rating would cause precision loss that retracting it wouldn't undo.
    """

    def sum_column(name: str) -> Column:
        if not name.startswith("rating_sum"):
            return F.sum(name)
        rating_count = col(name.replace("rating_sum", "rated"))
        return F.sum(
            when(rating_count != 0, rating_count * col("rating")).otherwise(0.0)
        )

    column_names = tallies.drop(*keys, "rating").columns
    return tallies.groupBy(*keys).agg(
        *[sum_column(name).alias(name) for name in column_names]
    )


def sum_tallies_over(window: WindowSpec) -> Column:
    """Sum tallies over a window into a struct for ``mean_rating`` and ``positive_ratio``."""
    return struct(*[F.sum(name).over(window).alias(name) for name in TALLY_COLUMNS])


def sum_tallies_where(condition: Column) -> Column:
    """Aggregate the tallies of rows matching ``condition`` into a struct."""
    return struct(
        *[F.sum(when(condition, col(name))).alias(name) for name in TALLY_COLUMNS]
    )


def mean_rating(tallies: Column | None = None) -> Column:
    """Compute the mean rating from a tally struct or the row's tally columns; null if unrated."""
    get_tally = col if tallies is None else tallies.getField
    return try_divide(get_tally("rating_sum"), get_tally("rated"))


def positive_ratio(tallies: Column | None = None) -> Column:
    """Compute net sentiment in [-1, 1] as ``(positive - negative) / reviews``."""
    get_tally = col if tallies is None else tallies.getField
    return try_divide(
        get_tally("positive") - get_tally("negative"), get_tally("reviews")
    )


def build_metric_columns(tallies: Column | None = None) -> list[Column]:
    """Build the standard output columns: ``reviews``, ``mean_rating`` and ``positive_ratio``."""
    review_count = col("reviews") if tallies is None else tallies["reviews"]
    return [
        zeroifnull(review_count).alias("reviews"),
        mean_rating(tallies).alias("mean_rating"),
        positive_ratio(tallies).alias("positive_ratio"),
    ]
