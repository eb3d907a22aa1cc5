"""Rating distributions, confidence intervals and Bayesian average rankings."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    ceil,
    col,
    collect_list,
    count,
    crc32,
    desc,
    floor,
    rint,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from reeltide.films.catalog import lead_entries
from reeltide.functions.numbers import clamp
from reeltide.functions.tallies import sum_tallies, mean_rating, build_tally_aggregates
from reeltide.operators.picking import top_n_per_key
from reeltide.operators.running import sum_after, sum_before, with_running_aggregates
from reeltide.operators.sizing import spread
from reeltide.reviews.typed import filter_titled

_QUARTILES = {"q1_rating": 0.25, "median_rating": 0.5, "q3_rating": 0.75}
_LOW_RATING = 1
_HIGH_RATING = 10


def compute_rating_profile(reviews: DataFrame) -> DataFrame:
    """Compute exact quartiles, extreme rating shares and label-rating correlation per title.

    Uses a per-title histogram of rating values, so individual ratings are never collected.
    """
    rating, votes = col("rating"), col("rated")
    histogram = (
        filter_titled(reviews)
        .groupBy("movie_title", "rating")
        .agg(*build_tally_aggregates())
        .filter(votes > 0)
    )
    running_aggregates = {
        "below": sum_before(votes),
        "above": sum_after(votes),
        "sum_below": sum_before(col("rating_sum")),
        "sum_above": sum_after(col("rating_sum")),
    }
    total_votes = col("below") + votes + col("above")
    title_mean = (col("sum_below") + col("rating_sum") + col("sum_above")) / total_votes

    def average_per_vote(value: Column) -> Column:
        return F.sum(value) / F.sum(votes)

    def compute_quantile(p: float) -> Column:
        position = p * (total_votes - 1)
        lower, upper = (
            F.max(when(col("below") <= round_func(position), rating))
            for round_func in (floor, ceil)
        )
        return lower + F.max(position - floor(position)) * (upper - lower)

    deviation = rating - title_mean
    net_polarity = col("positive") - col("negative")
    polarity_variance = average_per_vote(col("positive") + col("negative")) - F.pow(
        average_per_vote(net_polarity), 2
    )
    stddev_product = sqrt(
        average_per_vote(votes * deviation * deviation) * polarity_variance
    )
    correlation = when(
        count("*") > 1,
        try_divide(average_per_vote(deviation * net_polarity), stddev_product),
    )
    return (
        with_running_aggregates(
            histogram, ["movie_title"], ["rating"], running_aggregates
        )
        .groupBy("movie_title")
        .agg(
            F.sum(votes).alias("rated"),
            *[compute_quantile(p).alias(name) for name, p in _QUARTILES.items()],
            average_per_vote(when(rating <= _LOW_RATING, votes).otherwise(0)).alias(
                "low_share"
            ),
            average_per_vote(when(rating >= _HIGH_RATING, votes).otherwise(0)).alias(
                "high_share"
            ),
            F.round(correlation, 9).alias("label_correlation"),
        )
    )


def rank_top_films(
    reviews: DataFrame, catalog: DataFrame, top_n: int = 10, prior_votes: int = 20
) -> DataFrame:
    """Return the top titles per genre and release year, ranked by Bayesian average rating.

    Every title gets ``prior_votes`` extra votes at the global mean, which shrinks the averages of
    titles with few ratings towards it.
    """
    title_tallies = reviews.groupBy("movie_title").agg(*build_tally_aggregates())
    global_mean = title_tallies.agg(*sum_tallies()).select(mean_rating()).scalar()
    weighted_rating = (col("rating_sum") + prior_votes * global_mean) / (
        col("rated") + prior_votes
    )
    films = (
        title_tallies.filter(col("rated") > 0)
        .join(lead_entries(catalog), "movie_title")
        .withColumns(
            {"release_year": year("release_date"), "weighted_rating": weighted_rating}
        )
    )
    sort_order = [desc("weighted_rating"), "movie_title"]
    return top_n_per_key(films, ["genre", "release_year"], sort_order, top_n).select(
        "genre", "release_year", "place", "movie_title", "rated", "weighted_rating"
    )


def compute_rating_intervals(
    reviews: DataFrame,
    min_ratings: int = 10,
    num_resamples: int = 1_000,
    confidence: float = 0.95,
    resolution: float = 0.001,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each title's mean rating.

    Sampling n ratings with replacement is one multinomial draw over the title's histogram, so the
    cost doesn't grow with n. Draws are seeded by title, making results reproducible.
    Ratings are binned at a relative ``resolution``, which bounds the size of each histogram.
    """
    probabilities = [(1 - confidence) / 2, (1 + confidence) / 2]

    @arrow_udf("array<double>")
    def bootstrap_interval(
        seeds: pa.Array, ratings: pa.Array, votes: pa.Array
    ) -> pa.Array:
        rows = zip(
            seeds.to_pylist(), ratings.to_pylist(), votes.to_pylist(), strict=True
        )
        bounds = [
            _bootstrap_mean_quantiles(*row, num_resamples, probabilities)
            for row in rows
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    bin_index = rint(asinh("rating") / resolution)
    histogram_bin = struct(mean_rating().alias("rating"), col("rated").alias("votes"))
    histograms = (
        filter_titled(reviews)
        .groupBy("movie_title", bin_index)
        .agg(
            *build_tally_aggregates(),
            F.min("rating").alias("least"),
            F.max("rating").alias("greatest"),
        )
        .filter(col("rated") > 0)
        .groupBy("movie_title")
        .agg(
            *sum_tallies(),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            sort_array(collect_list(histogram_bin)).alias("bars"),
        )
        .filter(col("rated") >= min_ratings)
    )
    bounds = bootstrap_interval(crc32("movie_title"), "bars.rating", "bars.votes")
    lower, upper = (
        clamp(col("bounds")[i], col("least"), col("greatest")) for i in (0, 1)
    )
    return (
        spread(histograms)
        .withColumn("bounds", bounds)
        .withColumns(
            {"mean_rating": mean_rating(), "rating_low": lower, "rating_high": upper}
        )
        .select("movie_title", "rated", "mean_rating", "rating_low", "rating_high")
    )


def _bootstrap_mean_quantiles(
    seed: int,
    ratings: list[float],
    votes: list[int],
    num_resamples: int,
    probabilities: Iterable[float],
) -> np.ndarray:
    total_votes = sum(votes)
    draws = np.random.default_rng(seed).multinomial(
        total_votes, np.divide(votes, total_votes), num_resamples
    )
    return np.quantile((draws * ratings).sum(axis=1) / total_votes, probabilities)
