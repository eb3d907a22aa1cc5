"""Corpus preparation stages, each a function of ``(spark, docs, data_dir)``.

The data directory contains ``documents``, ``labels`` and ``benchmark`` as ``NAME.parquet``. Every
stage preserves its input columns, regardless of their names, and returns no rows for empty input.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, when

from reeltide.llm import mixing
from reeltide.llm.decontamination import drop_contaminated
from reeltide.llm.frames import pack_rows, unpack_rows
from reeltide.llm.jaccard import drop_near_duplicates
from reeltide.llm.personal_data import find_personal_data
from reeltide.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from reeltide.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% evaluation holdout set. False for null ids."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~is_held_out(col("doc_id"))))


def assign_source_weights(docs: DataFrame) -> dict[str | None, float]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point, nulls last."""
    return dict(zip(mixing.collect_source_names(docs), cycle(SOURCE_WEIGHTS)))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scoring at least ``TOXICITY_THRESHOLD``. Null and empty texts are kept."""
    scored = score_toxicity(
        _select_with_packed_row(docs, "text"), train_toxicity_model(spark, data_dir)
    )
    return unpack_rows(
        scored.filter((col("score") < TOXICITY_THRESHOLD) | (size("hits") == 0))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with tags and update ``n_chars`` for redacted texts. No rows are dropped."""
    redacted = find_personal_data(_select_with_packed_row(docs, "doc_id", "text"))
    row = col("row").withField("text", col("redacted_text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted_text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size("spans") > 0, length).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return unpack_rows(redacted.select(row.alias("row")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times, indexed by ``copy``. Texts with no words are dropped."""
    word_counts = mixing.with_word_counts(
        _select_with_packed_row(docs, "doc_id", "source", "text")
    ).drop("text")
    mixed = mixing.explode_copies(
        mixing.mix_sources(word_counts, assign_source_weights(docs))
    )
    return unpack_rows(mixed, copy=col("copy"))


def _select_with_packed_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operator output cannot overwrite it."""
    return pack_rows(docs).select("row", *[f"row.{name}" for name in columns])
