"""Applying lexicon edits and rescoring the affected reviews."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from reeltide.language.lexicon import Lexicon
from reeltide.language.scoring import score_and_label, with_lexicon_entries
from reeltide.operators.picking import filter_without_pushdown, latest_per_key


def apply_edits(lexicon: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert each token's latest edit into the lexicon. A null ``kind`` deletes the token."""
    latest_edits = latest_per_key(edits, ["token"], ["edited_at", "edit_id"]).select(
        *lexicon.columns
    )
    unedited_entries = lexicon.join(edits, "token", "left_anti")
    return unedited_entries.unionByName(latest_edits.filter(col("kind").isNotNull()))


def diff_lexicons(lexicon: DataFrame, *others: DataFrame) -> DataFrame:
    """Return one entry for each token that differs between the lexicons."""
    entry_counts = (
        reduce(DataFrame.unionByName, others, lexicon).groupBy(*lexicon.columns).count()
    )
    return (
        entry_counts.filter(col("count") <= len(others))
        .drop("count")
        .dropDuplicates(["token"])
    )


def filter_reviews_with_tokens(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return reviews containing any token in ``lexicon``. This is much cheaper than scoring."""
    has_match = exists("_entries", lambda entry: entry.isNotNull())
    return filter_without_pushdown(
        with_lexicon_entries(reviews, lexicon), has_match
    ).select(*reviews.columns)


def rescore(scored_reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Rescore and return rows whose score changed, with ``old_compound`` and ``old_sentiment``."""
    previous = scored_reviews.withColumnsRenamed(
        {"compound": "old_compound", "sentiment": "old_sentiment"}
    )
    rescored = score_and_label(previous, lexicon)
    return filter_without_pushdown(rescored, col("compound") != col("old_compound"))
