"""Release features: each film's mean rating and net sentiment over four cumulative periods.

Reviews are pre-aggregated by title and day before the catalog join, and the catalog is reduced to
distinct release dates. Rows per film are therefore bounded by the number of days, limiting skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, expr, row_number, when

from reeltide.films.catalog import (
    get_distinct_titles,
    filter_dated_titles,
    with_release_dates,
)
from reeltide.functions.columns import named
from reeltide.functions.tallies import sum_tallies, build_tally_aggregates
from reeltide.functions.times import (
    ONE_WEEK_DAYS,
    TWO_WEEKS_DAYS,
    before_release,
    to_day_slot,
    is_within_cutoff,
)
from reeltide.operators.joins import has_hot_key, lookup_join
from reeltide.reviews.typed import filter_titled
from reeltide.sources.scratch import materialize

PERIODS = (
    "total",
    "before_release",
    "one_week_after_release",
    "two_week_after_release",
)

# Maps each measure to its (numerator, denominator) sums.
_MEASURES = {"positive_ratio": ("net", "reviews"), "rating": ("rating_sum", "rated")}
FEATURES = tuple(f"{measure}_{period}" for measure in _MEASURES for period in PERIODS)


def release_features(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the eight features for every catalog row and every unmatched reviewed title."""
    return outer_join_catalog(
        compute_title_features(compute_period_sums(reviews, catalog)), catalog
    )


def aggregate_by_day_slot(reviews: DataFrame, signed: bool = False) -> DataFrame:
    """Aggregate reviews by title and day. ``review_time`` is the day slot, or null if undated."""
    day_slot = to_day_slot(col("review_time")).alias("review_time")
    return (
        filter_titled(reviews)
        .groupBy(*_get_grouping_keys(signed), day_slot)
        .agg(*build_tally_aggregates(signed))
    )


def compute_period_sums(
    reviews: DataFrame, catalog: DataFrame, signed: bool = False
) -> DataFrame:
    """Compute the feature sums per reviewed title and period. They are additive across loads.

    For duplicate catalog titles, a review counts once per catalog row whose cutoff it meets, but
    only once in the total. ``signed`` sums are also grouped by rating for ``merge_rating_tallies``.
    """
    release_window = Window.partitionBy("movie_title").orderBy("release_date")
    releases = (
        filter_dated_titles(catalog)
        .groupBy("movie_title", "release_date")
        .agg(count("*").alias("listings"))
        .withColumn("date_no", row_number().over(release_window))
    )
    review_time = col("review_time")
    release_date = col("release_date")
    listings = col("listings")
    period_weights = [
        when(col("date_no") > 1, 0).otherwise(1),
        when(before_release(review_time, release_date), listings).otherwise(0),
        when(
            is_within_cutoff(review_time, release_date, ONE_WEEK_DAYS), listings
        ).otherwise(0),
        when(
            is_within_cutoff(review_time, release_date, TWO_WEEKS_DAYS), listings
        ).otherwise(0),
    ]
    sums = [
        expr(f"sum({name} * {period}) AS {name}_{period}")
        for period in PERIODS
        for ratio_columns in _MEASURES.values()
        for name in ratio_columns
    ]
    return (
        aggregate_by_day_slot(reviews, signed)
        .withColumn("net", col("positive") - col("negative"))
        .join(releases, "movie_title", "left")
        .withColumns(dict(zip(PERIODS, period_weights, strict=True)))
        .groupBy(*_get_grouping_keys(signed))
        .agg(*sums)
    )


def merge_period_sums(sums: DataFrame) -> DataFrame:
    """Merge the ``compute_period_sums`` results of multiple loads."""
    keys = _get_grouping_keys(signed="rating" in sums.columns)
    return sums.groupBy(*keys).agg(*sum_tallies(sums.drop(*keys).columns))


def compute_title_features(sums: DataFrame) -> DataFrame:
    """Compute the ``reviews`` count and the eight features for each title that has reviews."""
    feature_exprs = [
        f"try_divide({numerator}_{period}, {denominator}_{period}) AS {measure}_{period}"
        for measure, (numerator, denominator) in _MEASURES.items()
        for period in PERIODS
    ]
    reviewed_titles = sums.filter("reviews_total > 0")
    return reviewed_titles.selectExpr(
        "movie_title", "reviews_total AS reviews", *feature_exprs
    )


def outer_join_catalog(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Full outer join the catalog with the per-title features.

    Spark can't split a skewed key in a full outer join. If any title, including null, has too many
    catalog rows for one task, union a left join and an anti join instead, as those can be split.
    """
    dated_catalog = with_release_dates(catalog)
    features = features.select("movie_title", *FEATURES)
    if not has_hot_key(catalog, ["movie_title"]):
        joined = dated_catalog.join(features, "movie_title", "full")
    else:
        features = materialize(features)
        unmatched_features = features.join(
            get_distinct_titles(catalog), "movie_title", "left_anti"
        )
        enriched_catalog = lookup_join(dated_catalog, features, ["movie_title"], "left")
        joined = enriched_catalog.unionByName(
            unmatched_features, allowMissingColumns=True
        )
    return joined.select(*map(named, catalog.columns), *FEATURES)


def sort_by_title(df: DataFrame) -> DataFrame:
    """Sort by title in code point order, with nulls last.

    The other columns break ties, which also lets a skewed title span multiple partitions.
    """
    return df.orderBy(asc_nulls_last("movie_title"), *map(named, df.columns))


def _get_grouping_keys(signed: bool) -> list[str]:
    return ["movie_title", "rating"] if signed else ["movie_title"]
