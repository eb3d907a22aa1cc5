"""Skew-aware joins against a lookup table that may be too large to broadcast."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, LongType, StructField, StructType

from reeltide.functions.columns import named
from reeltide.operators.sizing import (
    fits_broadcast,
    fits_one_task,
    is_file_scan,
    rows_per_task,
)
from reeltide.sources.scratch import materialize

_MOST_BROADCAST_KEYS = 100_000
_KEY_LIST_REPLICAS = 1_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-aware ``df.join(lookup, keys, how)``. Supports inner and left joins.

    The lookup is broadcast only if its size is known. For large inputs, a lookup of unknown size is
    materialized and measured first. Above the broadcast threshold both sides are shuffled, and keys
    with too many rows on either side, or too many output rows, are salted across enough tasks.
    """
    keys = list(keys)
    if not fits_broadcast(lookup):
        if fits_one_task(df) and fits_one_task(lookup):
            return df.join(lookup, keys, how)
        lookup = lookup if is_file_scan(lookup) else materialize(lookup)
        if not fits_broadcast(lookup):
            return _salted_join(df, lookup, keys, how)
    return df.join(broadcast(lookup), keys, how)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key exceeds the per-task row limit. Runs a count on large inputs."""
    return not fits_one_task(df) and not _find_hot_keys(df, keys).isEmpty()


def transform_with_hot_key_split(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(subset, is_hot)`` to any hot-key rows and to the rest, then union them."""
    if fits_one_task(df):
        return transform(df, False)
    hot_keys = materialize(_find_hot_keys(df, keys))
    if not (num_hot_keys := hot_keys.count()):
        return transform(df, False)
    flagged = _join_hot_keys(df, keys, hot_keys, num_hot_keys)
    is_hot = col("_rows").isNotNull()
    hot_df, normal_df = (
        flagged.filter(condition).drop("_rows") for condition in (is_hot, ~is_hot)
    )
    return transform(normal_df, False).unionByName(transform(hot_df, True))


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Salt hot keys on both sides and join each pair of salt buckets separately."""
    salt_counts = materialize(_compute_salt_counts(df, lookup, keys))
    if not (num_hot_keys := salt_counts.count()):
        return df.join(lookup, keys, how)

    def salt_and_replicate(
        side: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(f"{name}s", lit(1)) for name in (salt_col, other_salt_col)
        )
        return (
            _join_hot_keys(side, keys, salt_counts, num_hot_keys)
            .withColumn(salt_col, pmod(_row_hash(side, keys), num_salts))
            .withColumn(other_salt_col, explode(sequence(lit(0), num_replicas - 1)))
        )

    left = salt_and_replicate(df, "_row_part", "_lookup_part").drop("_row_parts")
    right = salt_and_replicate(lookup, "_lookup_part", "_row_part").drop(
        "_lookup_parts"
    )
    joined = left.join(right, [*keys, "_row_part", "_lookup_part"], how)
    # A key salted on the lookup side always has matches, so drop unmatched rows from empty buckets.
    is_valid = (coalesce("_lookup_parts", lit(1)) == 1) | col("_row_parts").isNotNull()
    return joined.filter(is_valid).drop(
        "_row_part", "_row_parts", "_lookup_part", "_lookup_parts"
    )


def _compute_salt_counts(
    df: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each side's salt bucket count for keys whose join output is too large for one task."""
    lookup_counts = _count_rows_per_key(lookup, keys).withColumnRenamed(
        "_rows", "_matches"
    )
    num_rows = col("_rows").cast("double")
    num_matches = coalesce("_matches", lit(1))
    num_tasks = ceil(num_rows * num_matches / rows_per_task(df.sparkSession))
    # Equal bucket sizes on both sides minimize row replication.
    lookup_salts = least(
        ceil(sqrt(num_tasks * num_matches / num_rows)), num_tasks, num_matches
    )
    non_null_counts = lookup_counts.dropna(subset=[f"_hot_key.{key}" for key in keys])
    return (
        _count_rows_per_key(df, keys)
        .join(non_null_counts, "_hot_key", "left")
        .filter(num_tasks > 1)
        .select(
            "_hot_key",
            ceil(num_tasks / lookup_salts).alias("_row_parts"),
            lookup_salts.alias("_lookup_parts"),
        )
    )


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    return counts.select(struct(*keys).alias("_hot_key"), "_rows")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _count_rows_per_key(df, keys).filter(
        col("_rows") > rows_per_task(df.sparkSession)
    )


def _join_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, num_hot_keys: int
) -> DataFrame:
    """Add the non-key columns of ``hot_keys`` to ``df`` with a null-safe left join.

    A key list too large to broadcast is still tiny relative to ``df``, so it is replicated and
    ``df`` is salted to distribute its rows evenly.
    """
    is_hot = struct(*keys) == col("_hot_key")
    if num_hot_keys <= _MOST_BROADCAST_KEYS:
        return df.join(broadcast(hot_keys), is_hot, "left").drop("_hot_key")
    replica_ids = sequence(lit(0), lit(_KEY_LIST_REPLICAS - 1))
    replicated = hot_keys.withColumn("_copy", explode(replica_ids))
    salted = df.withColumn("_salt", pmod(_row_hash(df, keys), lit(_KEY_LIST_REPLICAS)))
    joined = salted.join(replicated, is_hot & (col("_salt") == col("_copy")), "left")
    return joined.drop("_hot_key", "_salt", "_copy")


def _row_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash that varies across a key's rows and is stable across task retries.

    ID columns are preferred so that unused text columns can be pruned. The partition ID separates
    exact duplicates.
    """
    leaves = [
        leaf
        for field in df.schema
        if field.name not in keys
        for leaf in _iter_atomic_fields(field, named(field.name))
    ]
    ids = [
        c
        for field, c in leaves
        if field.dataType == LongType() and field.name.endswith("_id")
    ]
    return xxhash64(spark_partition_id(), *(ids or (column for _, column in leaves)))


def _iter_atomic_fields(
    field: StructField, column: Column
) -> Iterator[tuple[StructField, Column]]:
    if isinstance(field.dataType, StructType):
        for nested_field in field.dataType:
            yield from _iter_atomic_fields(nested_field, column[nested_field.name])
    elif isinstance(field.dataType, AtomicType):
        yield field, column
