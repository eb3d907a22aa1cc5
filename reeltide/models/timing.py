"""Ratings adjusted for review timing relative to the release date."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, get, posexplode, when

from reeltide.films.catalog import get_first_release_dates
from reeltide.films.features import aggregate_by_day_slot
from reeltide.functions.numbers import clamp
from reeltide.functions.tallies import sum_tallies_where, mean_rating
from reeltide.functions.times import ONE_WEEK_DAYS, days_since_release
from reeltide.sources.scratch import materialize

# Weeks since release. Values outside this range are clamped to the first or last week.
_WEEKS = range(-1, 9)


def timing_adjusted_ratings(
    reviews: DataFrame, catalog: DataFrame, penalty: float = 5.0
) -> DataFrame:
    """Adjust each title's rating using the ridge model rating = mean + title effect + week effect.

    Given the week effects, each title effect has a closed form. Substituting it leaves ten
    equations, built from one aggregation over the titles and solved exactly without iteration.
    """
    week = floor(
        days_since_release(col("review_time"), col("release_date")) / ONE_WEEK_DAYS
    )
    week = clamp(week, _WEEKS[0], _WEEKS[-1])

    def sum_by_week(name: str) -> Column:
        values = (
            when(col("week") == week_num, col(name)).otherwise(0) for week_num in _WEEKS
        )
        return array(*map(F.sum, values))

    titles = materialize(
        aggregate_by_day_slot(reviews)
        .join(get_first_release_dates(catalog), "movie_title")
        .withColumn("week", week)
        .groupBy("movie_title")
        .agg(
            sum_tallies_where(col("week").isNotNull()).alias("dated"),
            sum_by_week("rated").alias("votes"),
            sum_by_week("rating_sum").alias("sums"),
        )
        .select("movie_title", "dated.rated", "dated.rating_sum", "votes", "sums")
        .filter(col("rated") > 0)
    )
    mean, week_effects = _fit_week_effects(titles, penalty)
    timing_effect = sum(
        col("votes")[i] * effect for i, effect in enumerate(week_effects)
    )
    residual_sum = col("rating_sum") - mean * col("rated") - timing_effect
    return titles.select(
        "movie_title",
        "rated",
        mean_rating().alias("mean_rating"),
        (mean + residual_sum / (col("rated") + penalty)).alias("adjusted_rating"),
    )


def _fit_week_effects(titles: DataFrame, penalty: float) -> tuple[float, list[float]]:
    """Return the overall mean rating and the fitted effect of each week."""
    week_weight = col("week_votes") / (col("rated") + penalty)
    cross_term_aggs = [F.sum(week_weight * col("votes")[i]) for i in range(len(_WEEKS))]
    week_stats = (
        titles.select("*", posexplode("votes").alias("place", "week_votes"))
        .groupBy("place")
        .agg(
            F.sum("week_votes"),
            F.sum(get("sums", "place")),
            F.sum(week_weight * col("rating_sum")),
            array(*cross_term_aggs),
        )
        .collect()
    )
    if not week_stats:
        return 0.0, [0.0] * len(_WEEKS)
    _, counts, sums, weighted_sums, cross_terms = map(
        np.array, zip(*sorted(week_stats), strict=True)
    )
    mean = sums.sum() / counts.sum()
    residuals = (sums - mean * counts) - (
        weighted_sums - mean * cross_terms.sum(axis=1)
    )
    return (
        float(mean),
        np.linalg.solve(np.diag(counts + penalty) - cross_terms, residuals).tolist(),
    )
