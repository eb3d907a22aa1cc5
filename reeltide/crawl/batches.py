"""Process crawl worker batches: one list of reviews per visit, or null if the visit failed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from reeltide.operators.picking import latest_per_key, top_n_per_key
from reeltide.reviews.typed import filter_titled


def flatten(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per review, with its list ``position``. Duplicates are kept."""
    return (
        batches.select(
            "batch_id", "link", posexplode("reviews").alias("position", "review")
        )
        .filter(col("review").isNotNull())
        .select("batch_id", "position", "link", "review.*")
    )


def preview(batches: DataFrame, limit: int = 2) -> DataFrame:
    """Return the first ``limit`` reviews per title, in page order, to spot-check a crawl."""
    page_order = ["link", "batch_id", "position"]
    return top_n_per_key(
        filter_titled(flatten(batches)), ["movie_title"], page_order, limit
    ).select(
        "movie_title",
        "place",
        "link",
        "review_contents",
        "review_rating",
        "review_timestamp",
    )


def latest_visits(batches: DataFrame) -> DataFrame:
    """Return the latest successful batch per link, falling back to the latest failed one.

    An empty list counts as a success and is kept, so a late-arriving older batch can't replace it.
    """
    succeeded = col("reviews").isNotNull()
    return latest_per_key(batches, ["link"], [succeeded, "crawled_at", "batch_id"])
