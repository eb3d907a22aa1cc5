"""Classify stored fetches and select the latest usable one per URL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from reeltide.markers import FILM_LINK
from reeltide.operators.picking import latest_per_key
from reeltide.operators.thinning import split_by_bloom_filter
from reeltide.sources.scratch import materialize

USABLE_OUTCOME = "usable"
FAILURE_OUTCOMES = ("no_response", "http_error", "no_results")

# Sort key that orders a URL's fetches from oldest to newest.
FETCH_ORDER = ("fetched_at", "snapshot_id")

# Replaces the ``html`` column with the extracted fields and passes the other columns through.
PageReader = Callable[[DataFrame], DataFrame]


class FetchIndex:
    """Metadata for all fetches, without the HTML, classified in a single scan.

    Pages are selected using these narrow rows, then parsed without shuffling their HTML.
    """

    def __init__(self, snapshots: DataFrame) -> None:
        fetches = materialize(classify_fetches(snapshots).drop("html"))
        is_usable = col("outcome") == USABLE_OUTCOME
        self._snapshots = snapshots
        self.failures = fetches.filter(~is_usable)
        self.current = newest_per_url(fetches.filter(is_usable))

    def read_searches(self, selected: DataFrame, reader: PageReader) -> DataFrame:
        """Return the search pages in ``selected`` with the fields extracted by ``reader``."""
        return read_selected_pages(
            filter_search_pages(self._snapshots), selected, reader
        )

    def read_films(self, selected: DataFrame, reader: PageReader) -> DataFrame:
        """Return the film pages in ``selected`` with the fields extracted by ``reader``."""
        return read_selected_pages(filter_film_pages(self._snapshots), selected, reader)


def read_selected_pages(
    pages: DataFrame, selected: DataFrame, reader: PageReader
) -> DataFrame:
    """Parse pages with ``reader`` and join the results to ``selected`` on ``snapshot_id``.

    A size-bounded Bloom filter on the ids prunes the scan. Only the extracted fields enter the
    join, so the HTML is never shuffled.
    """
    candidates, _ = split_by_bloom_filter(
        pages.select("snapshot_id", "html"), selected, ["snapshot_id"]
    )
    return reader(candidates).join(selected, "snapshot_id").drop("snapshot_id")


def classify_fetches(snapshots: DataFrame) -> DataFrame:
    """Add ``page_kind`` (search or film) and ``outcome`` (usable or the failure reason)."""
    page_kind = when(_is_search_page(), "search").otherwise("film")
    return snapshots.withColumns(
        {"page_kind": page_kind, "outcome": _classify_outcome()}
    )


def filter_usable_fetches(snapshots: DataFrame) -> DataFrame:
    """Keep the fetches that returned a usable page."""
    return snapshots.filter(_classify_outcome() == USABLE_OUTCOME)


def filter_failed_fetches(snapshots: DataFrame) -> DataFrame:
    """Return the failed fetches with their ``outcome``, dropping ``html``."""
    return (
        classify_fetches(snapshots)
        .filter(col("outcome") != USABLE_OUTCOME)
        .drop("html")
    )


def filter_search_pages(pages: DataFrame) -> DataFrame:
    """Keep the search result pages."""
    return pages.filter(_is_search_page())


def filter_film_pages(pages: DataFrame) -> DataFrame:
    """Keep the pages that show a film and its reviews."""
    return pages.filter(~_is_search_page())


def newest_per_url(pages: DataFrame) -> DataFrame:
    """Return the latest fetch for each URL in ``pages``."""
    return latest_per_key(pages, ["url"], FETCH_ORDER)


def _is_search_page() -> Column:
    return col("search_query").isNotNull()


def _classify_outcome() -> Column:
    status, html = col("status"), col("html")
    return (
        when(status.isNull() | html.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(_is_search_page() & ~html.contains(FILM_LINK), "no_results")
        .otherwise(USABLE_OUTCOME)
    )
