"""Daily film trends. Windows run over daily aggregates, so each title has one row per day."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, when, zeroifnull

from reeltide.functions.tallies import (
    sum_tallies_over,
    mean_rating,
    positive_ratio,
    build_tally_aggregates,
)
from reeltide.functions.times import ONE_WEEK_DAYS
from reeltide.reviews.typed import filter_titled


def compute_daily_trends(reviews: DataFrame) -> DataFrame:
    """Compute volume, rolling seven-day metrics and a running count per title and review date."""
    rolling_tallies = col("week")
    return (
        _aggregate_daily(reviews)
        .withColumn("week", sum_tallies_over(_day_range_window(1 - ONE_WEEK_DAYS, 0)))
        .select(
            "movie_title",
            "review_date",
            "reviews",
            rolling_tallies["reviews"].alias("reviews_7d"),
            mean_rating(rolling_tallies).alias("rating_7d"),
            positive_ratio(rolling_tallies).alias("positive_ratio_7d"),
            F.sum("reviews")
            .over(_day_range_window(Window.unboundedPreceding, 0))
            .alias("reviews_to_date"),
        )
    )


def detect_burst_days(
    reviews: DataFrame,
    min_reviews: int = 5,
    spike_factor: int = 3,
    min_rating_shift: float = 3.0,
) -> DataFrame:
    """Detect days with at least ``spike_factor`` times the prior week's average daily volume.

    A burst is ``bombing`` or ``boosting`` if the day's mean rating is at least ``min_rating_shift``
    below or above that of all earlier days, and ``volume`` otherwise.
    """
    volume = col("reviews")
    rating_shift = F.round(col("day_rating") - col("earlier_rating"), 6)
    burst_kind = when(rating_shift <= -min_rating_shift, "bombing").when(
        rating_shift >= min_rating_shift, "boosting"
    )
    return (
        _aggregate_daily(reviews)
        .select(
            "movie_title",
            "review_date",
            "reviews",
            zeroifnull(F.sum(volume).over(_day_range_window(-ONE_WEEK_DAYS, -1))).alias(
                "prior_week"
            ),
            mean_rating().alias("day_rating"),
            mean_rating(
                sum_tallies_over(_day_range_window(Window.unboundedPreceding, -1))
            ).alias("earlier_rating"),
        )
        .filter(
            (volume >= min_reviews)
            & (ONE_WEEK_DAYS * volume >= spike_factor * col("prior_week"))
        )
        .withColumn("burst_kind", burst_kind.otherwise("volume"))
    )


def _aggregate_daily(reviews: DataFrame) -> DataFrame:
    review_date = col("review_time").cast("date")
    return (
        filter_titled(reviews)
        .groupBy("movie_title", review_date.alias("review_date"))
        # Filter on an aggregate to block predicate pushdown, which would parse timestamps twice.
        .agg(*build_tally_aggregates(), F.min(unix_date(review_date)).alias("day"))
        .filter(col("day").isNotNull())
    )


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-title range window between two day offsets from the current row's date."""
    return (
        Window.partitionBy("movie_title")
        .orderBy("day")
        .rangeBetween(start_offset, end_offset)
    )
