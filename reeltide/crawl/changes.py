"""Change feed of reviews added, edited or removed between consecutive fetches of a film page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from reeltide.crawl.site import read_films, explode_review_items
from reeltide.crawl.snapshots import (
    FETCH_ORDER,
    filter_film_pages,
    read_selected_pages,
    filter_usable_fetches,
)
from reeltide.operators.running import min_after, sum_before, with_running_aggregates
from reeltide.sources.scratch import materialize


def detect_review_changes(snapshots: DataFrame) -> DataFrame:
    """Diff the reviews in each usable film page fetch against the previous one for the same URL.

    Each page is parsed once and used in up to two comparisons: as the new side of its own, and as
    the old side of the next fetch's. Pages fetched only once are skipped.
    """
    pages = filter_film_pages(filter_usable_fetches(snapshots))
    aggregates = {
        "earlier": sum_before(lit(1)),
        "next": min_after(struct(*FETCH_ORDER)),
    }
    current_id = when(col("earlier") > 0, col("snapshot_id"))
    next_id = col("next.snapshot_id")
    comparisons = (
        with_running_aggregates(
            pages.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER, aggregates
        )
        .filter(coalesce(current_id, next_id).isNotNull())
        .select("snapshot_id", "url", array(current_id, next_id).alias("comparisons"))
    )
    parsed_pages = read_selected_pages(pages, materialize(comparisons), read_films)

    def get_first_review(side: int) -> Column:
        side_position = when(col("side") == side, col("position"))
        return min_by(struct("review_contents", "review_rating"), side_position)

    new, old = col("new"), col("old")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("edited")
    )
    return (
        explode_review_items(parsed_pages)
        .select("*", posexplode("comparisons").alias("side", "snapshot_id"))
        .filter(col("snapshot_id").isNotNull())
        .groupBy("snapshot_id", "item_id", "url")
        .agg(get_first_review(0).alias("new"), get_first_review(1).alias("old"))
        .filter(~new.eqNullSafe(old))
        .select(
            "snapshot_id",
            "item_id",
            "url",
            change_kind.alias("change_kind"),
            old["review_contents"].alias("old_contents"),
            new["review_contents"].alias("new_contents"),
            old["review_rating"].alias("old_rating"),
            new["review_rating"].alias("new_rating"),
        )
    )
