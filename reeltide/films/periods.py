"""Review metrics around release, at a finer granularity than the four cumulative periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from reeltide.films.catalog import (
    get_first_release_dates,
    lead_entries,
    filter_dated_titles,
    with_release_dates,
)
from reeltide.films.features import aggregate_by_day_slot
from reeltide.functions.tallies import (
    TALLY_COLUMNS,
    sum_tallies,
    sum_tallies_over,
    sum_tallies_where,
    build_metric_columns,
    mean_rating,
    build_tally_aggregates,
)
from reeltide.functions.times import (
    ONE_WEEK_DAYS,
    TWO_WEEKS_DAYS,
    before_release,
    release_cutoff,
    days_since_release,
    ceil_to_date,
    seconds_between,
    is_within_cutoff,
)
from reeltide.operators.joins import lookup_join
from reeltide.operators.picking import latest_per_key
from reeltide.reviews.typed import filter_titled

_QUANTILE_ACCURACY = 10_000


def assign_review_periods(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each review to every catalog row for its title and flag the periods it falls in."""
    entries = with_release_dates(catalog).select(
        "movie_title", "entry_id", "release_date"
    )
    review_time = col("review_time")
    release_date = col("release_date")
    return lookup_join(reviews, entries, ["movie_title"], "left").select(
        "line_id",
        "entry_id",
        "movie_title",
        days_since_release(review_time, release_date).alias("day_offset"),
        before_release(review_time, release_date).alias("before_release"),
        is_within_cutoff(review_time, release_date, ONE_WEEK_DAYS).alias("by_one_week"),
        is_within_cutoff(review_time, release_date, TWO_WEEKS_DAYS).alias(
            "by_two_weeks"
        ),
    )


def compute_period_stats(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute counts, mean rating and its standard error per title and non-overlapping period."""
    review_time = col("review_time")
    release_date = col("release_date")
    period = (
        when(review_time.isNull(), "undated")
        .when(before_release(review_time, release_date), "before")
        .when(is_within_cutoff(review_time, release_date, ONE_WEEK_DAYS), "week_1")
        .when(is_within_cutoff(review_time, release_date, TWO_WEEKS_DAYS), "week_2")
        .otherwise("later")
    )
    return (
        lookup_join(reviews, get_first_release_dates(catalog), ["movie_title"])
        .groupBy("movie_title", period.alias("period"))
        .agg(*build_tally_aggregates(), stddev_samp("rating").alias("deviation"))
        .withColumn("mean_rating", mean_rating())
        .withColumn("rating_stderr", try_divide("deviation", sqrt("rated")))
        .drop("rating_sum", "deviation")
    )


def release_curves(
    reviews: DataFrame, catalog: DataFrame, start_offset: int = -7, end_offset: int = 28
) -> DataFrame:
    """Compute each dated title's cumulative metrics at each midnight in a range around release."""
    effective_offset = datediff(ceil_to_date(col("review_time")), "release_date")
    day_bucket = when(
        effective_offset <= end_offset, greatest(effective_offset, lit(start_offset))
    )
    daily_increment = when(
        col("day").isNotNull(), struct("day", struct(*TALLY_COLUMNS))
    )
    cumulative_window = Window.partitionBy("movie_title").orderBy("day_offset")
    return (
        get_first_release_dates(catalog)
        .join(aggregate_by_day_slot(reviews), "movie_title", "left")
        .groupBy("movie_title", day_bucket.alias("day"))
        .agg(*sum_tallies())
        # Each title now has at most one row per day in the range, few enough to collect into a map.
        .groupBy("movie_title")
        .agg(map_from_entries(collect_list(daily_increment)).alias("gains"))
        .withColumn("day_offset", explode(sequence(lit(start_offset), lit(end_offset))))
        .withColumn("gain", try_element_at("gains", "day_offset"))
        .select("movie_title", "day_offset", "gain.*")
        .withColumn("so_far", sum_tallies_over(cumulative_window))
        .select("movie_title", "day_offset", *build_metric_columns(col("so_far")))
    )


def point_in_time_features(
    review_versions: DataFrame,
    catalog: DataFrame,
    horizons: Sequence[int] = (0, ONE_WEEK_DAYS, TWO_WEEKS_DAYS),
) -> DataFrame:
    """Compute each dated title's metrics from the data crawled by each post-release horizon.

    A review version is valid from its crawl time to the next version's, both rounded up to
    midnight. Only the latest version of a day can be valid, so history is at most one row per day.
    """
    known_from = ceil_to_date(col("crawled_at")).alias("known_from")
    projected = review_versions.select(
        "review_id", known_from, "crawled_at", "movie_title", "rating", "polarity"
    )
    history_window = Window.partitionBy("review_id").orderBy("known_from")
    interval_tallies = (
        latest_per_key(projected, ["review_id", "known_from"], ["crawled_at"])
        .withColumn("known_until", lead("known_from").over(history_window))
        .groupBy("movie_title", "known_from", "known_until")
        .agg(*build_tally_aggregates())
    )
    as_of_date = date_add("release_date", "horizon_days")
    known_until = col("known_until")
    is_valid = (col("known_from") <= as_of_date) & (
        known_until.isNull() | (as_of_date < known_until)
    )
    return (
        get_first_release_dates(catalog)
        .join(interval_tallies, "movie_title", "left")
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .groupBy("movie_title", "horizon_days")
        .agg(sum_tallies_where(is_valid).alias("known"))
        .select("movie_title", "horizon_days", *build_metric_columns(col("known")))
    )


def compute_metrics_by_nearest_release(
    reviews: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute metrics for titles with multiple releases, attributing each review to the nearest.

    The boundary between two releases is their midpoint, with ties going to the earlier one. It
    always falls at midnight or noon, so reviews are pre-aggregated into half-day buckets.
    """
    release_window = Window.partitionBy("movie_title").orderBy("release_date")
    release_day = unix_date("release_date")
    lower_bound = col("opens")
    upper_bound = col("closes")
    releases = (
        filter_dated_titles(catalog)
        .groupBy("movie_title", "release_date")
        .agg(F.min("entry_id").alias("entry_id"))
        .withColumn("opens", release_day + lag(release_day).over(release_window))
        .withColumn("closes", release_day + lead(release_day).over(release_window))
        .filter(lower_bound.isNotNull() | upper_bound.isNotNull())
    )
    review_date = col("review_time").cast("date")
    half_day_offset = ceil(
        seconds_between(release_cutoff(review_date), col("review_time")) / (12 * 3600)
    )
    half_day = (2 * unix_date(review_date) + half_day_offset.cast("int")).alias(
        "half_day"
    )
    tallies = (
        filter_titled(reviews)
        .groupBy("movie_title", half_day)
        .agg(*build_tally_aggregates())
    )
    is_nearest_release = (lower_bound.isNull() | (lower_bound < col("half_day"))) & (
        upper_bound.isNull() | (col("half_day") <= upper_bound)
    )
    return (
        releases.join(tallies, "movie_title", "left")
        .groupBy("movie_title", "release_date", "entry_id")
        .agg(sum_tallies_where(is_nearest_release).alias("own"))
        .select(
            "movie_title", "release_date", "entry_id", *build_metric_columns(col("own"))
        )
    )


def compute_review_age_quantiles(
    reviews: DataFrame,
    catalog: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate per-genre quantiles of hours from release to review, within 0.01% rank error."""
    age_seconds = seconds_between(
        release_cutoff(col("release_date")), col("review_time")
    )
    age_hours = age_seconds.cast("double") / 3600
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        lookup_join(reviews, lead_entries(catalog), ["movie_title"])
        .groupBy("genre")
        .agg(
            count("review_time").alias("reviews"),
            percentile_approx(age_hours, probabilities, _QUANTILE_ACCURACY).alias(
                "ages"
            ),
        )
        .select("*", posexplode("ages").alias("index", "age_hours"))
        .select(
            "genre",
            get(lit(list(percentiles)), "index").alias("pct"),
            "reviews",
            "age_hours",
        )
    )
