"""Market comparisons across films: genres, distributors, competing releases and admissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    get,
    grouping_id,
    lit,
    log1p,
    sequence,
    transform,
    try_divide,
    year,
    zeroifnull,
)

from reeltide.films.catalog import get_first_release_dates, lead_entries
from reeltide.films.features import FEATURES, aggregate_by_day_slot
from reeltide.functions.numbers import safe_corr
from reeltide.functions.tallies import (
    sum_tallies,
    sum_tallies_where,
    build_metric_columns,
    mean_rating,
    build_tally_aggregates,
)
from reeltide.functions.times import (
    ONE_WEEK_DAYS,
    TWO_WEEKS_DAYS,
    before_release,
    is_in_opening_period,
)
from reeltide.operators.joins import lookup_join
from reeltide.operators.running import with_mean_rank
from reeltide.sources.scratch import materialize

_GROUP_LEVELS = ["genre_year", "genre", "year", "all"]


def genre_year_subtotals(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate review metrics by genre and release year, with subtotals and a grand total."""
    return (
        reviews.groupBy("movie_title")
        .agg(*build_tally_aggregates())
        .join(lead_entries(catalog), "movie_title")
        .withColumn("release_year", year("release_date"))
        .cube("genre", "release_year")
        .agg(
            get(lit(_GROUP_LEVELS), grouping_id().cast("int")).alias("group_level"),
            count("*").alias("films"),
            avg(mean_rating()).alias("film_mean_rating"),
            *sum_tallies(),
        )
        .select(
            "group_level",
            "genre",
            "release_year",
            "films",
            *build_metric_columns(),
            "film_mean_rating",
        )
    )


def compute_hype_gap(
    reviews: DataFrame, catalog: DataFrame, min_rating_drop: float = 1.0
) -> DataFrame:
    """Compare each distributor's mean rating before release and in the two-week opening period.

    Only films rated in both periods are included, weighted equally. ``films_dropped`` counts those
    whose rating fell by at least ``min_rating_drop``.
    """
    review_time = col("review_time")
    release_date = col("release_date")
    rating_before = col("before")
    rating_after = col("after")
    return (
        aggregate_by_day_slot(reviews)
        .join(lead_entries(catalog), "movie_title")
        .groupBy("movie_title", "distributor")
        .agg(
            mean_rating(
                sum_tallies_where(before_release(review_time, release_date))
            ).alias("before"),
            mean_rating(
                sum_tallies_where(is_in_opening_period(review_time, release_date))
            ).alias("after"),
        )
        .filter(rating_before.isNotNull() & rating_after.isNotNull())
        .groupBy("distributor")
        .agg(
            count("*").alias("films"),
            avg(rating_before).alias("rating_before"),
            avg(rating_after).alias("rating_after"),
            count_if(F.round(rating_before - rating_after, 6) >= min_rating_drop).alias(
                "films_dropped"
            ),
        )
    )


def compute_share_of_voice(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each dated title's share of all reviews written in its two-week opening period.

    Market totals are aggregated by day and exploded to the 15 release dates whose opening period
    overlaps that day. Films then join on release date, which avoids a film-to-film self-join.
    """
    review_time = col("review_time")
    release_date = col("release_date")
    opening_tallies = sum_tallies_where(is_in_opening_period(review_time, release_date))
    daily_tallies = aggregate_by_day_slot(reviews)
    releases = get_first_release_dates(catalog)
    title_totals = (
        releases.join(daily_tallies, "movie_title", "left")
        .groupBy("movie_title", "release_date")
        .agg(opening_tallies.alias("own"))
    )
    review_date = review_time.cast("date")
    market_totals = (
        daily_tallies.groupBy("review_time")
        .agg(*sum_tallies())
        .withColumn(
            "release_date", explode(_build_date_range(review_date, -TWO_WEEKS_DAYS, 0))
        )
        .groupBy("release_date")
        .agg(opening_tallies.alias("market"))
    )
    nearby_release_counts = (
        releases.groupBy("release_date")
        .count()
        .withColumn(
            "release_date",
            explode(_build_date_range(release_date, -ONE_WEEK_DAYS, ONE_WEEK_DAYS)),
        )
        .groupBy("release_date")
        .agg(F.sum("count").alias("releases"))
    )
    market_lookup = nearby_release_counts.join(market_totals, "release_date", "left")

    def get_competitor_total(name: str) -> Column:
        return col("market")[name] - zeroifnull(col("own")[name])

    own_reviews = zeroifnull("own.reviews")
    return lookup_join(title_totals, market_lookup, ["release_date"]).select(
        "movie_title",
        own_reviews.alias("own_reviews"),
        zeroifnull("market.reviews").alias("market_reviews"),
        try_divide(own_reviews, "market.reviews").alias("voice_share"),
        try_divide(
            get_competitor_total("rating_sum"), get_competitor_total("rated")
        ).alias("rival_rating"),
        (col("releases") - 1).alias("rival_releases"),
    )


def compute_audience_correlations(features: DataFrame) -> DataFrame:
    """Correlate each release feature with admissions: Pearson (on log admissions) and Spearman."""
    valid_films = features.filter(col("audience_3weeks") >= 0)
    observations = valid_films.unpivot(
        "audience_3weeks", list(FEATURES), "feature", "value"
    )
    observations = materialize(observations.filter(col("value").isNotNull()))
    ranked = with_mean_rank(observations, ["feature"], "value", into="value_rank")
    ranked = with_mean_rank(
        ranked, ["feature"], "audience_3weeks", into="audience_rank"
    )
    correlations = ranked.groupBy("feature").agg(
        count("*").alias("films"),
        safe_corr(col("value"), log1p("audience_3weeks")).alias("pearson"),
        safe_corr(col("value_rank"), col("audience_rank")).alias("spearman"),
    )
    feature_names = features.sparkSession.tvf.explode(lit(list(FEATURES))).toDF(
        "feature"
    )
    return feature_names.join(correlations, "feature", "left").fillna({"films": 0})


def _build_date_range(date: Column, start_offset: int, end_offset: int) -> Column:
    return transform(
        sequence(lit(start_offset), lit(end_offset)), lambda days: date_add(date, days)
    )
