"""Review sessionization. A wave is a session of a title's reviews with gaps of at most six hours.

Spark's session windows would send all of a title's reviews to one task and, without a watermark,
rewrite every session in every batch. Sessions are merged from six-hour tumbling windows instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, window

from reeltide.functions.tallies import sum_tallies, build_tally_aggregates
from reeltide.reviews.typed import filter_titled

_SESSION_GAP = "6 hours"


def aggregate_fixed_windows(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews by title and six-hour tumbling window, which can't span two sessions."""
    return (
        filter_titled(reviews)
        .groupBy("movie_title", window("review_time", _SESSION_GAP))
        .agg(
            F.min("review_time").alias("wave_start"),
            F.max("review_time").alias("wave_end"),
            *build_tally_aggregates(),
        )
        .drop("window")
    )


def unite_waves(waves: DataFrame) -> DataFrame:
    """Merge a title's sessions that overlap or are separated by at most the session gap."""
    title_window = Window.partitionBy("movie_title").orderBy("wave_start")
    max_previous_end = F.max("wave_end").over(
        title_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        waves.withColumn(
            "apart",
            col("wave_start") > max_previous_end + expr(f"INTERVAL {_SESSION_GAP}"),
        )
        .withColumn("wave_no", count_if("apart").over(title_window))
        .groupBy("movie_title", "wave_no")
        .agg(
            F.min("wave_start").alias("wave_start"),
            F.max("wave_end").alias("wave_end"),
            *sum_tallies(),
        )
        .drop("wave_no")
    )
