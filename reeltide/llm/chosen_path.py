"""Candidate search for the Chosen Path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", ICDE 2018. A
bucket of sets is split by sampling ``1 / threshold`` tokens from each set with shared hash
functions, and grouping sets with the same sampled token into a child bucket. A similar pair shares
one child on average and tends to stay together, while other pairs are separated. Small buckets are
compared by brute force, and independent runs are repeated until the target recall is reached.

Buckets too large for a single task are split in Spark, and the remaining recursion runs locally.
The output is *clusters* of candidate texts rather than pairs, so it stays linear in corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reeltide.llm.frames import iter_text_slices
from reeltide.llm.shingles import Shingles, label_connected_components
from reeltide.llm.words import counts_to_offsets, mix64
from reeltide.operators.joins import lookup_join
from reeltide.operators.thinning import split_by_bloom_filter
from reeltide.sources.scratch import materialize

_SIGNATURE_SIZE = 128
_PLANNED_DEPTH = 12
_DENSITY_PROBES = 8
_CLUSTER_SCHEMA = (
    "run int, depth int, cluster bigint, leader binary, size bigint, digest binary"
)


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for the Chosen Path join.

    ``recall`` applies to the worst case: pairs exactly at the ``threshold`` in the deepest bucket.
    Buckets of up to ``brute_force_size`` texts are not split, and buckets of up to ``task_size``
    texts are split within a single task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    brute_force_size: int = 128
    task_size: int = 4096

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def least_agreement(self) -> float:
        """Minimum signature similarity for a candidate pair: the threshold minus 3.5 standard deviations."""
        return self.threshold - 3.5 * math.sqrt(
            self.threshold * (1 - self.threshold) / _SIGNATURE_SIZE
        )

    def loss(self, depth: int) -> float:
        """Return the probability that one run separates a pair at the threshold within ``depth`` splits."""
        full_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        miss_prob = 0.0
        for _ in range(depth):
            branch_miss = 1 - self.threshold * (1 - miss_prob)
            miss_prob = branch_miss**full_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss
            )
        return miss_prob

    def runs_needed(self, miss_prob: float) -> int:
        """Estimate the additional runs needed to reach the target recall from the current ``miss_prob``."""
        run_miss_prob = max(self.loss(_PLANNED_DEPTH), 1e-9)
        return max(math.ceil(math.log((1 - self.recall) / miss_prob, run_miss_prob)), 1)

    def split(
        self, buckets: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split buckets by one level, returning row indices (possibly repeated) and their child buckets."""
        row_indices, child_buckets = [], []
        for branch in range(math.ceil(1 / self.threshold)):
            hashes = mix64(buckets.view(np.uint64) + np.uint64(branch + 1))
            selected = np.flatnonzero(hashes / 2.0**64 <= 1 / self.threshold - branch)
            tokens = signatures[selected, hashes[selected] % np.uint64(_SIGNATURE_SIZE)]
            row_indices.append(selected)
            child_buckets.append(mix64(hashes[selected] ^ tokens).view(np.int64))
        return np.concatenate(row_indices), np.concatenate(child_buckets)

    def is_dense(self, signatures: np.ndarray) -> bool:
        """Return whether a bucket's sampled signatures are too similar for splitting to terminate."""
        pairs = np.triu_indices(len(signatures), 1)
        return bool(
            _compute_pairwise_similarity(signatures)[pairs].mean()
            >= self.least_agreement
        )


def find_clusters(packed_df: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Cluster packed documents, deduplicated by ``digest``, and return one row per membership.

    A similar pair shares a ``cluster`` with probability ``config.recall``. ``size`` is the number
    of texts in the cluster, and ``leader`` is its minimum digest.
    """
    round_dfs, runs, miss_prob = [], range(0), 1.0
    while miss_prob > 1 - config.recall:
        runs = range(runs.stop, runs.stop + config.runs_needed(miss_prob))
        round_dfs.append(
            materialize(
                _split_large_buckets(
                    _build_initial_buckets(packed_df, config, runs), config
                )
            )
        )
        max_depths = dict(round_dfs[-1].groupBy("run").agg(F.max("depth")).collect())
        miss_prob *= math.prod(config.loss(max_depths.get(run, 1)) for run in runs)
    return (
        reduce(DataFrame.unionByName, round_dfs)
        .dropna(subset="digest")
        .drop("run", "depth")
    )


def _build_initial_buckets(
    packed_df: DataFrame, config: ChosenPathConfig, runs: range
) -> DataFrame:
    """Compute each text's signature and its first-level buckets for all runs in a single pass."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            signatures = Shingles.of(texts, config.shingle_words).samples(
                _SIGNATURE_SIZE
            )
            roots = [np.full(len(texts), run << 32) for run in runs]
            buckets = [
                config.split(root, signatures)[1].reshape(-1, len(texts))
                for root in roots
            ]
            run_ids = np.repeat(runs, list(map(len, buckets))).astype(np.int32)
            paths = pa.StructArray.from_arrays(
                [np.tile(run_ids, len(texts)), np.concatenate(buckets).T.ravel()],
                ["run", "bucket"],
            )
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(run_ids)
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    # 16 bits are enough to distinguish tokens within a bucket.
                    "samples": [row.tobytes() for row in signatures.astype("<u2")],
                    "paths": pa.ListArray.from_arrays(offsets, paths),
                }
            )

    schema = (
        "digest binary, samples binary, paths array<struct<run: int, bucket: bigint>>"
    )
    signatures_df = _deduplicate_texts(
        materialize(packed_df.mapInArrow(assign_buckets, schema))
    )
    return signatures_df.select(
        "digest", "samples", inline("paths"), lit(1).alias("depth")
    )


def _deduplicate_texts(texts_df: DataFrame) -> DataFrame:
    """Keep one row per ``digest``, using a Bloom filter to avoid shuffling rows known to be unique."""
    duplicate_digests_df = materialize(
        texts_df.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        texts_df, duplicate_digests_df, ["digest"]
    )
    return unique_df.unionByName(materialize(candidates_df.dropDuplicates(["digest"])))


def _split_large_buckets(members_df: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Split buckets in Spark until each fits in a task or is dense, then cluster them."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, child_buckets = config.split(
                batch["bucket"].to_numpy(), _to_signature_matrix(batch["samples"])
            )
            child_rows = batch.drop_columns("bucket").take(indices)
            yield child_rows.append_column("bucket", pa.array(child_buckets))

    small_dfs, dense_dfs = [], []
    while True:
        bucket_sizes_df = materialize(
            members_df.groupBy("bucket").count().where("count > 1")
        )
        candidates_df, _ = split_by_bloom_filter(
            members_df, bucket_sizes_df, ["bucket"]
        )
        large_df = bucket_sizes_df.where(col("count") > config.task_size).select(
            "bucket"
        )
        if large_df.isEmpty():
            small_dfs.append(candidates_df)
            break
        candidates_df = materialize(candidates_df)
        density_df = materialize(
            _estimate_bucket_densities(
                lookup_join(candidates_df, large_df, ["bucket"]), config
            )
        )
        flagged_df = lookup_join(candidates_df, density_df, ["bucket"], "left")
        small_dfs.append(
            flagged_df.where("is_dense is null").select(members_df.columns)
        )
        dense_dfs.append(
            flagged_df.where("is_dense").withColumnRenamed("bucket", "cluster")
        )
        parents_df = flagged_df.where("not is_dense").withColumn(
            "depth", col("depth") + 1
        )
        parents_df = parents_df.select("digest", "samples", "run", "depth", "bucket")
        members_df = materialize(
            parents_df.mapInArrow(split_batches, parents_df.schema)
        )
    local_df = _cluster_buckets_locally(
        _deduplicate_buckets(reduce(DataFrame.unionByName, small_dfs), config), config
    )
    return reduce(
        DataFrame.unionByName,
        (df.select(local_df.columns) for df in dense_dfs),
        local_df,
    )


def _estimate_bucket_densities(
    members_df: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Flag dense buckets from a small random sample of members, selected map-side before the shuffle."""

    @arrow_udf("boolean")
    def is_dense(probes: pa.Array) -> pa.Array:
        return pa.array(
            [config.is_dense(_to_signature_matrix(sample.values)) for sample in probes],
            pa.bool_(),
        )

    sort_keys = [
        xxhash64("digest", "bucket", lit(seed)) for seed in range(_DENSITY_PROBES // 2)
    ]
    probes = array(
        *[agg_fn("samples", key) for key in sort_keys for agg_fn in (min_by, max_by)]
    )
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("digest").alias("leader"),
        count("*").alias("size"),
        probes.alias("probes"),
    )
    return buckets_df.select(
        "bucket", "leader", "size", is_dense("probes").alias("is_dense")
    )


def _deduplicate_buckets(members_df: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Prune small buckets with the same members as another, before their signatures are shuffled.

    Similar texts collide in most runs, and brute force finds the same clusters each time. Deeper
    buckets (``depth > 1``) are not deduplicated, because their depths determine the number of runs.
    """
    buckets_df = members_df.groupBy("depth", "bucket").agg(
        count("*").alias("size"), bit_xor(xxhash64("digest")).alias("texts")
    )
    can_deduplicate = (col("depth") == 1) & (col("size") <= config.brute_force_size)
    dedup_key = (
        when(can_deduplicate, col("texts")).otherwise(col("bucket")).alias("work")
    )
    distinct_df = (
        buckets_df.where("size > 1")
        .groupBy(dedup_key)
        .agg(F.min("bucket").alias("bucket"))
    )
    candidates_df, _ = split_by_bloom_filter(
        members_df, materialize(distinct_df.select("bucket")), ["bucket"]
    )
    return candidates_df


def _cluster_buckets_locally(
    members_df: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Cluster buckets that fit in a task. Extra rows with a null digest record the depths reached."""
    row_type = to_arrow_type(StructType.fromDDL(_CLUSTER_SCHEMA))

    def iter_cluster_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        digests, signatures = batch["members"].flatten().flatten()
        digests = digests.to_numpy(zero_copy_only=False)
        signatures = _to_signature_matrix(signatures)
        spans = pairwise(counts_to_offsets(batch["members"].value_lengths().to_numpy()))
        for key, span in zip(
            batch.drop_columns("members").to_pylist(), spans, strict=True
        ):
            leaves = list(
                _iter_leaf_buckets(
                    config, signatures, np.arange(*span), key["bucket"], key["depth"]
                )
            )
            if (max_depth := max(depth for depth, _ in leaves)) > 1:
                yield key["run"], max_depth, None, None, None, None
            for depth, leaf in leaves:
                for cluster in _cluster_leaf(config, signatures, leaf):
                    members = sorted(digests[cluster])
                    cluster_id = xxhash.xxh3_64_intdigest(b"".join(members)) - 2**63
                    yield from (
                        (
                            key["run"],
                            depth,
                            cluster_id,
                            members[0],
                            len(members),
                            digest,
                        )
                        for digest in members
                    )

    def cluster_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(iter_cluster_rows(batch)), row_type)
            )

    sorted_members = sort_array(collect_list(struct("digest", "samples"))).alias(
        "members"
    )
    buckets_df = (
        members_df.repartition("bucket")
        .groupBy("run", "depth", "bucket")
        .agg(sorted_members)
    )
    return buckets_df.where(size("members") > 1).mapInArrow(
        cluster_batches, _CLUSTER_SCHEMA
    )


def _iter_leaf_buckets(
    config: ChosenPathConfig,
    signatures: np.ndarray,
    members: np.ndarray,
    bucket: int,
    depth: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Recursively split a bucket, yielding ``(depth, members)`` for each small or dense leaf."""
    if len(members) <= config.brute_force_size:
        yield depth, members
        return
    probes = np.random.default_rng(abs(bucket)).permutation(members)[:_DENSITY_PROBES]
    if config.is_dense(signatures[probes]):
        yield depth, members
        return
    indices, children = config.split(np.full(len(members), bucket), signatures[members])
    order = np.argsort(children, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(children[order])) + 1):
        yield from _iter_leaf_buckets(
            config,
            signatures,
            members[indices[group]],
            int(children[group[0]]),
            depth + 1,
        )


def _cluster_leaf(
    config: ChosenPathConfig, signatures: np.ndarray, leaf: np.ndarray
) -> list[np.ndarray]:
    """Cluster a small leaf by pairwise signature comparison, or return a dense leaf as one cluster."""
    if len(leaf) == 1:
        return []
    if len(leaf) > config.brute_force_size:
        return [leaf]
    labels = label_connected_components(
        _compute_pairwise_similarity(signatures[leaf]) >= config.least_agreement
    )
    return [leaf[labels == label] for label in np.flatnonzero(np.bincount(labels) > 1)]


def _compute_pairwise_similarity(signatures: np.ndarray) -> np.ndarray:
    return (signatures[:, None] == signatures).sum(
        axis=2, dtype=np.uint8
    ) / _SIGNATURE_SIZE


def _to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    buffer = b"".join(signatures.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, "<u2").reshape(-1, _SIGNATURE_SIZE)
