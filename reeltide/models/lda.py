"""Vectorized latent Dirichlet allocation (LDA) using online variational Bayes.

Spark ML runs inference one document at a time, so small-matrix overhead dominates on short
documents. Here each task batches documents of similar length. The updates, convergence criterion
and random draws match ``pyspark.ml.clustering.LDA`` with a subsampling rate of 1 and a fixed
document concentration, so the same seed produces the same model in both.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unwrap_udt

# A document has converged once the mean absolute change in its topic counts is at most this.
_CONVERGENCE_TOLERANCE = 1e-3

# Approximate number of terms per inference group, sized to fit in the CPU cache.
_TERMS_PER_GROUP = 8_000

# Unconverged documents are regrouped once they make up at most this fraction of their group.
_MIN_ACTIVE_FRACTION = 0.75

# The seed a fitted Spark ML model uses to initialize inference for each document.
_INFERENCE_SEED = 1_421_925_485

_DIGAMMA_SHIFTS = np.arange(8.0)[:, None]
_SERIES_POWERS = -np.array([1.0, 2, 4, 6, 8, 10])[:, None]
_SERIES_COEFFICIENTS = 1 / np.array([2, 12, -120, 252, -240, 132])


def fit_topics(
    documents: DataFrame,
    num_topics: int,
    num_iterations: int,
    *,
    learning_offset: float,
    learning_decay: float,
    topic_concentration: float,
    seed: int,
) -> np.ndarray:
    """Fit the term-topic weight matrix to the sparse, non-empty count vectors in ``features``.

    Each iteration samples the documents with replacement at a fraction of 1.
    """
    spark = documents.sparkSession
    num_partitions = documents.rdd.getNumPartitions()
    # Random initialization needs only the vector size from the data. It consumes the first seed.
    topics_matrix = (
        LDA(k=num_topics, maxIter=0, seed=seed)
        .fit(documents.limit(1))
        .topicsMatrix()
        .toArray()
    )
    rng = spark._jvm.java.util.Random(seed)
    rng.nextLong()

    indexed = _unpack_features(documents).withColumn(
        "id", monotonically_increasing_id()
    )
    num_updates = 0
    for _ in range(num_iterations):
        sampled = indexed.select("id", "terms", "counts").sample(
            True, 1.0, rng.nextLong()
        )
        if sampled.isEmpty():
            continue
        base_seed, num_updates = rng.nextLong(), num_updates + 1
        initial_gammas = [
            _init_topic_counts(spark, base_seed + i, num_topics)
            for i in range(num_partitions)
        ]
        estimate = (
            _expected_counts(sampled, topics_matrix, initial_gammas)
            + topic_concentration
        )
        learning_rate = (learning_offset + num_updates) ** -learning_decay
        topics_matrix = (1 - learning_rate) * topics_matrix + learning_rate * estimate
    return topics_matrix


def with_topic_distribution(
    documents: DataFrame, topics_matrix: np.ndarray
) -> DataFrame:
    """Replace ``features`` with ``shares``, each document's topic distribution, summing to 1."""
    likelihoods = _likelihoods(topics_matrix)
    key_schema = documents.drop("features").schema
    initial_gamma = _init_topic_counts(
        documents.sparkSession, _INFERENCE_SEED, topics_matrix.shape[1]
    )

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gammas = _DocumentBatch(batch, likelihoods).mixes(initial_gamma)
            shares = pa.array(
                list(gammas / gammas.sum(axis=1)[:, None]), pa.list_(pa.float64())
            )
            yield batch.select(key_schema.names).append_column("shares", shares)

    return _unpack_features(documents).mapInArrow(
        infer_partition, f"{key_schema.toDDL()}, shares array<double>"
    )


def _expected_counts(
    sampled: DataFrame, topics_matrix: np.ndarray, initial_gammas: list[np.ndarray]
) -> np.ndarray:
    """Compute expected term-topic counts, deduplicating sampled documents for inference."""
    likelihoods = _likelihoods(topics_matrix)
    topic_cols = [f"topic_{i}" for i in range(topics_matrix.shape[1])]

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(likelihoods.shape[::-1])
        initial_gamma = initial_gammas[TaskContext.get().partitionId()]
        for batch in batches:
            _, first_indices, sample_counts = np.unique(
                batch["id"], return_index=True, return_counts=True
            )
            unique_docs = _DocumentBatch(batch.take(first_indices), likelihoods)
            topic_weights = np.exp(_digamma(unique_docs.mixes(initial_gamma)))
            for rows, terms, counts, term_likelihoods in unique_docs.groups(
                np.arange(len(first_indices))
            ):
                scaled = (
                    _scaled_counts(counts, term_likelihoods, topic_weights[rows])
                    * sample_counts[rows, None]
                )
                for total, topic_weight in zip(
                    totals, topic_weights[rows].T, strict=True
                ):
                    np.add.at(
                        total, terms.ravel(), (scaled * topic_weight[:, None]).ravel()
                    )
        nonzero_terms = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_terms, *(totals * likelihoods.T)[:, nonzero_terms]],
            ["term", *topic_cols],
        )

    partial_sums = sampled.mapInArrow(
        accumulate_counts,
        ", ".join(["term long", *(f"{c} double" for c in topic_cols)]),
    )
    sums = partial_sums.groupBy("term").sum(*topic_cols).toArrow()
    expected = np.zeros(topics_matrix.shape)
    expected[sums["term"].to_numpy()] = np.column_stack(sums.columns[1:])
    return expected


class _DocumentBatch:
    """A batch of documents as ``terms`` and ``counts``, with per-topic term likelihoods."""

    def __init__(self, batch: pa.RecordBatch, likelihoods: np.ndarray) -> None:
        self._terms = batch["terms"].flatten().to_numpy()
        self._counts = batch["counts"].flatten().to_numpy()
        self._lengths = batch["terms"].value_lengths().to_numpy()
        self._offsets = np.cumsum(self._lengths) - self._lengths
        self._likelihoods = likelihoods

    def groups(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, terms, zero-padded counts and likelihoods, bucketed by length."""
        rows = rows[np.argsort(-self._lengths[rows], kind="stable")]
        while len(rows):
            positions = np.arange(self._lengths[rows[0]])
            group, rows = np.split(rows, [max(_TERMS_PER_GROUP // len(positions), 1)])
            valid_mask = positions < self._lengths[group, None]
            flat_indices = self._offsets[group, None] + positions * valid_mask
            terms = self._terms[flat_indices]
            term_likelihoods = (
                self._likelihoods.take(terms, axis=0).swapaxes(1, 2).copy()
            )
            yield group, terms, self._counts[
                flat_indices
            ] * valid_mask, term_likelihoods

    def mixes(self, initial_gamma: np.ndarray) -> np.ndarray:
        """Update each document's topic counts (gamma) from ``initial_gamma`` until convergence."""
        gammas = np.tile(initial_gamma, (len(self._lengths), 1))
        prior = 1 / len(initial_gamma)
        unconverged = np.ones(len(gammas), bool)
        uniform_weights = np.full(len(initial_gamma), 1 / len(initial_gamma))
        while unconverged.any():
            for rows, _, counts, term_likelihoods in self.groups(
                np.flatnonzero(unconverged)
            ):
                gamma, active = gammas[rows], unconverged[rows]
                while np.count_nonzero(active) > _MIN_ACTIVE_FRACTION * len(rows):
                    topic_weights = np.exp(_digamma(gamma))
                    term_sums = (
                        term_likelihoods
                        @ _scaled_counts(counts, term_likelihoods, topic_weights)[
                            :, :, None
                        ]
                    )[:, :, 0]
                    delta = (topic_weights * term_sums + prior - gamma) * active[
                        :, None
                    ]
                    gamma += delta
                    active = np.abs(delta) @ uniform_weights > _CONVERGENCE_TOLERANCE
                gammas[rows], unconverged[rows] = gamma, active
        return gammas


def _scaled_counts(
    counts: np.ndarray, term_likelihoods: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Divide each count by its term's likelihood in that document."""
    likelihood = (topic_weights[:, None] @ term_likelihoods)[:, 0]
    likelihood += 1e-100
    return np.divide(counts, likelihood, out=likelihood)


def _likelihoods(topics_matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        np.exp(_digamma(topics_matrix) - _digamma(topics_matrix.sum(axis=0)))
    )


def _digamma(values: np.ndarray) -> np.ndarray:
    """Compute digamma using the asymptotic series at x + 8 and the recurrence relation."""
    x = values.ravel()
    log = np.log(x + 8)
    exact = (
        log
        - _SERIES_COEFFICIENTS @ np.exp(_SERIES_POWERS * log)
        - np.add.reduce(1 / (x + _DIGAMMA_SHIFTS))
    )
    # Match Spark ML's digamma, which is low by up to 3e-9, enough to affect a share's sixth digit.
    spark_bias = np.maximum(x, x - np.floor(x) + 49) ** -4.0 / 60
    return (exact - spark_bias).reshape(values.shape)


def _init_topic_counts(spark: SparkSession, seed: int, num_topics: int) -> np.ndarray:
    """Sample initial topic counts near 1 using the same random generator as Spark ML."""
    # Py4J would pass a small seed as an int, which seeds the generator differently than a long.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_halves[0], seed_halves[1] = (
        np.array([seed % 2**64], ">u8").view(">i4").tolist()
    )
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister(seed_halves)
    distributions = spark._jvm.breeze.stats.distributions
    gamma_dist = distributions.Gamma(100.0, 0.01, distributions.RandBasis(rng))
    return np.array([gamma_dist.draw() for _ in range(num_topics)])


def _unpack_features(documents: DataFrame) -> DataFrame:
    vector = unwrap_udt("features")
    unpacked = documents.withColumns(
        {"terms": vector["indices"], "counts": vector["values"]}
    )
    return unpacked.drop("features")
