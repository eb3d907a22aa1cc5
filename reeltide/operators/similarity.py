"""A cosine similarity join of sparse vectors that prunes most pairs by prefix filtering.

It uses the prefix bound of Anastasiu and Karypis, "L2AP", ICDE 2014. Each unit vector's features
are sorted by ascending frequency, and ``reach`` is the L2 norm of the suffix starting at a feature.
A shared feature and all later ones contribute at most the product of the two suffix norms to the
cosine, so vectors only need to be joined on rare features, where that product is large.

The exact candidate set still grows superlinearly with the number of items. When lower recall is
acceptable, items are joined only on features that alone contribute a tenth of the threshold, since
most similar pairs share one. Recall is estimated from an exact join of a bounded sample of items,
and if it is too low, the join falls back to the exact method.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from reeltide.operators.joins import lookup_join
from reeltide.operators.running import sum_after, sum_before, with_running_aggregates
from reeltide.sources.scratch import materialize

# The fraction of the threshold that may come from features excluded from the candidate join.
_UNINDEXED_FRACTION = 0.75
_STRONG_MATCH_FRACTION = 0.1
_NUM_BANDS = 4
_BLOCK_SIZE = 1_000


def find_similar_pairs(
    entries: DataFrame, threshold: float, recall: float = 1.0, probes: int = 500
) -> DataFrame:
    """Return ``(first, second, cosine)`` for item pairs whose cosine is at least ``threshold``.

    ``entries`` holds ``(item, feature, weight)`` rows with non-negative weights, and the threshold
    must be in (0, 1]. Cosines are exact. With a ``recall`` below 1, the approximate result is used
    only if it achieves that recall on a sample of ``probes`` items.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    vectors = _normalize_vectors(
        entries.toDF("item", "feature", "weight").filter(col("weight") > 0)
    )
    if recall < 1:
        sample = (
            vectors.select("item").distinct().orderBy(xxhash64("item")).take(probes)
        )
        items = [item for (item,) in sample]
        sample_candidates = _generate_candidates(
            vectors, threshold, vectors.filter(col("item").isin(items))
        )
        strong_matches = _compute_partial_similarities(
            vectors, None, "weight", _STRONG_MATCH_FRACTION * threshold
        )
        strong_matches = materialize(strong_matches.drop("seen"))
        pairs = materialize(
            _verify_candidates(
                vectors,
                strong_matches.unionByName(sample_candidates).distinct(),
                threshold,
            )
        )
        sample_pairs = pairs.filter(
            col("first").isin(items) | col("second").isin(items)
        )
        missed = sample_pairs.join(
            strong_matches.select(*_ordered_pair_columns()),
            ["first", "second"],
            "left_anti",
        )
        if missed.count() <= (1 - recall) * sample_pairs.count():
            return pairs
    return _verify_candidates(
        vectors, _generate_candidates(vectors, threshold), threshold
    )


def _ordered_pair_columns() -> list[Column]:
    pair_cols = "shorter", "longer"
    return [least(*pair_cols).alias("first"), greatest(*pair_cols).alias("second")]


def _verify_candidates(
    vectors: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    candidates = materialize(candidates)
    shorter, longer = (
        vectors.select(
            col("item").alias(side), "feature", col("weight").alias(f"in_{side}")
        )
        for side in ("shorter", "longer")
    )
    candidate_features = lookup_join(shorter, candidates, ["shorter"])
    return (
        lookup_join(candidate_features, longer, ["longer", "feature"])
        .groupBy(*_ordered_pair_columns())
        .agg(
            least(F.sum(col("in_shorter") * col("in_longer")), lit(1.0)).alias("cosine")
        )
        .filter(F.round("cosine", 12) >= threshold)
    )


def _normalize_vectors(entries: DataFrame) -> DataFrame:
    """L2-normalize the weights and add each feature's suffix norm as ``reach``.

    Features unique to one item count towards its norm but are dropped from the result.
    """
    feature_counts = entries.groupBy("feature").agg(count("*").alias("holders"))
    squared_weight = col("weight") * col("weight")
    measures = {
        "rarer": sum_before(squared_weight),
        "commoner": sum_after(squared_weight),
        "before": sum_before(lit(1)),
        "after": sum_after(lit(1)),
    }
    running_sums = with_running_aggregates(
        lookup_join(entries, feature_counts, ["feature"]),
        ["item"],
        ["holders", "feature"],
        measures,
    )
    norm = sqrt(col("rarer") + squared_weight + col("commoner"))
    vector_cols = {
        "weight": col("weight") / norm,
        "reach": sqrt(squared_weight + col("commoner")) / norm,
        "features": col("before") + 1 + col("after"),
    }
    shared_features = running_sums.withColumns(vector_cols).filter(col("holders") > 1)
    return materialize(shared_features.drop(*measures))


def _generate_candidates(
    vectors: DataFrame, threshold: float, query_vectors: DataFrame | None = None
) -> DataFrame:
    """Return the pairs whose partial similarity plus the suffix bound reaches the threshold."""
    suffix_bound = _UNINDEXED_FRACTION * threshold
    partial_scores = _compute_partial_similarities(
        vectors, query_vectors, "reach", suffix_bound
    )
    return partial_scores.filter(col("seen") >= threshold - suffix_bound).drop("seen")


def _compute_partial_similarities(
    vectors: DataFrame,
    query_vectors: DataFrame | None,
    filter_col: str,
    min_product: float,
) -> DataFrame:
    """Compute each pair's partial dot product as ``seen``.

    Only features where the product of the two ``filter_col`` values is at least ``min_product``
    count. If ``query_vectors`` is given, only pairs involving one of them are returned.

    The join key includes the feature and a band of ``filter_col``, so two items with small values
    are never paired. Frequent features are also salted into blocks to spread them across tasks.
    """
    band = floor(_NUM_BANDS * F.log(least(filter_col, lit(1.0))) / log(min_product))
    num_blocks = ceil(col("holders") / _BLOCK_SIZE)
    entry = struct("item", "weight", "reach", "features")
    block = pmod(F.hash("item"), num_blocks)
    index_entries = vectors.filter(col(filter_col) >= min_product).select(
        "feature", band.alias("band"), block.alias("block"), entry.alias("b")
    )
    query_entries = (
        (vectors if query_vectors is None else query_vectors)
        .filter(col(filter_col) >= min_product)
        .withColumn("band", explode(sequence(lit(0), _NUM_BANDS - band)))
        .withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
        .select("feature", "band", "block", entry.alias("a"))
    )
    a, b = col("a"), col("b")
    is_pair = a["item"] < b["item"] if query_vectors is None else a["item"] != b["item"]
    pair = [
        struct(side["features"].alias("size"), side["item"].alias("item"))
        for side in (a, b)
    ]
    return (
        query_entries.join(index_entries, ["feature", "band", "block"])
        .filter(is_pair & (a[filter_col] * b[filter_col] >= min_product))
        .groupBy(array(*pair).alias("ends"))
        .agg(F.sum(a["weight"] * b["weight"]).alias("seen"))
        .select(
            array_min("ends")["item"].alias("shorter"),
            array_max("ends")["item"].alias("longer"),
            "seen",
        )
    )
