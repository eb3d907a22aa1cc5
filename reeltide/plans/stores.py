"""Persistent tables maintained by incremental loads.

Loads are idempotent, and the result does not depend on how they are split or ordered. They are also
atomic: a load that fails midway leaves the table unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.crawl import unkeyed
from reeltide.crawl.batches import flatten, latest_visits
from reeltide.crawl.snapshots import newest_per_url, filter_usable_fetches
from reeltide.films.features import (
    outer_join_catalog,
    merge_period_sums,
    compute_period_sums,
    compute_title_features,
)
from reeltide.functions.tallies import merge_rating_tallies
from reeltide.language.lexicon import Lexicon
from reeltide.language.scoring import TEXT_COLUMN, label
from reeltide.reviews.sightings import with_first_last_seen, merge_reviews
from reeltide.reviews.typed import parse_review_fields
from reeltide.sources.ledger import Ledger
from reeltide.sources.store import LoadLog, UpsertTable


class PageStore:
    """Stores the latest usable page snapshot for each URL."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, newest_per_url)

    def load(self, load_id: str, snapshots_df: DataFrame) -> None:
        """Upsert snapshots. Failed or older fetches never overwrite a stored page."""
        self._table.upsert(load_id, filter_usable_fetches(snapshots_df))

    def read(self) -> DataFrame:
        """Return the current pages, including their HTML."""
        return self._table.read()


class ReviewStore:
    """Stores the latest record for each review, deduplicated across crawls."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, merge_reviews)

    def load(self, load_id: str, sightings_df: DataFrame) -> None:
        """Upsert rows from the review log."""
        self._table.upsert(load_id, with_first_last_seen(sightings_df))

    def read(self) -> DataFrame:
        """Return the latest record for each review, with ``first_seen`` and ``last_seen``."""
        return self._table.read()


class BatchStore:
    """Stores the reviews from each film page's latest successful crawl."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, latest_visits)

    def load(self, load_id: str, batches_df: DataFrame) -> None:
        """Replace the reviews for successfully crawled links, leaving the others unchanged."""
        self._table.upsert(load_id, batches_df)

    def read(self) -> DataFrame:
        """Return one row per stored review."""
        return flatten(self._table.read())

    def failed_links(self) -> DataFrame:
        """Return the links for which every crawl failed, with the time of the last attempt."""
        return (
            self._table.read()
            .filter(col("reviews").isNull())
            .select("link", "crawled_at")
        )


class UnkeyedReviewStore:
    """Stores the reviews from all crawl batches, deduplicated without a review ID."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, f"{path}/reviews", unkeyed.merge_sightings)
        self._batch_ids = LoadLog(spark, f"{path}/batch_ids")

    def load(self, load_id: str, batches_df: DataFrame) -> None:
        """Upsert complete batches, skipping any already merged by an earlier load."""
        merged_load_ids = {load.id for load in self._table.log.loads()}
        previous_loads = [
            load for load in self._batch_ids.loads() if load.id in merged_load_ids
        ]
        self._batch_ids.append(load_id, batches_df.select("batch_id"))
        if previous_loads:
            batches_df = batches_df.join(
                self._batch_ids.read(previous_loads), "batch_id", "left_anti"
            )
        self._table.upsert(load_id, unkeyed.extract_sightings(batches_df))

    def read(self) -> DataFrame:
        """Return each review with its latest title, best known timestamp and crawl times."""
        return unkeyed.resolve_merged_reviews(self._table.read())


class FeatureStore:
    """Maintains the feature table computed from each review's latest sighting.

    Each load labels only its own rows and updates only the aggregates of the affected titles. The
    lexicon and the catalog's dates must not change during the lifetime of a store.
    """

    def __init__(
        self, spark: SparkSession, path: str, lexicon: Lexicon, catalog: DataFrame
    ) -> None:
        self._reviews = Ledger(
            spark, f"{path}/reviews", "review_id", "crawled_at", latest=True
        )
        self._sums = UpsertTable(spark, f"{path}/features", merge_period_sums)
        self._lexicon = lexicon
        self._catalog = catalog

    def load(self, load_id: str, sightings_df: DataFrame) -> None:
        """Upsert reviews, keeping the latest sighting of each, and update the aggregates."""
        parsed_df = parse_review_fields(
            label(sightings_df, self._lexicon), col("crawled_at")
        )
        self._reviews.record(load_id, parsed_df.drop(TEXT_COLUMN))
        self._reviews.post(
            self._sums,
            lambda changes_df: compute_period_sums(
                changes_df, self._catalog, signed=True
            ),
        )

    def read(self) -> DataFrame:
        """Return the current feature table."""
        sums_df = merge_rating_tallies(self._sums.read(), ["movie_title"])
        return outer_join_catalog(compute_title_features(sums_df), self._catalog)
