"""Apply each corpus operator to a full table in a data directory, with one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from reeltide.llm import mixing, quality, stages, tokens
from reeltide.llm.decontamination import find_contamination
from reeltide.llm.jaccard import assign_similarity_classes
from reeltide.llm.personal_data import DISCOVERED_KIND, find_personal_data
from reeltide.llm.stages import read_corpus_table
from reeltide.llm.substrings import remove_repeated_passages
from reeltide.llm.toxicity import score_toxicity
from reeltide.llm.warc import read_warc, write_warc
from reeltide.sources.scratch import materialize, create_scratch_folder

TOKEN_LIMIT = 4096


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled (``taken``) per document for a mix the same size as the corpus."""
    docs = _load_documents(spark, data_dir, "source")
    word_counts = materialize(mixing.with_word_counts(docs).drop("text"))
    mixed_df = mixing.mix_sources(
        word_counts, stages.assign_source_weights(word_counts)
    )
    sampled_size = (col("copies") * col("size")).alias("taken")
    detail_cols = "source", "rate", "copies"
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_size, *detail_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without held-out labels."""
    scored_df = score_toxicity(
        _load_documents(spark, data_dir), stages.train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        stages.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= stages.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items each document contains, verbatim or with different parameters."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_load_documents(spark, data_dir), benchmark).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit ``TOKEN_LIMIT``."""
    prefix_counts = col("prefix_tokens")
    return tokens.with_prefix_tokens(_load_documents(spark, data_dir)).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        tokens.total_token_count(prefix_counts).alias("n_tokens"),
        (tokens.total_token_count(prefix_counts) > TOKEN_LIMIT).alias("over_limit"),
        tokens.max_prefix_length(prefix_counts, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a hash of the structured PII spans."""
    pii_df = find_personal_data(_load_documents(spark, data_dir))

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    structured_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return pii_df.select(
        "doc_id",
        *[
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        sha2(serialize_spans(structured_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base checks, and the cascade result."""
    docs = _load_documents(spark, data_dir)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics = {name: getattr(quality, name) for name in metric_names}
    evaluated_df = quality.apply_cascade(docs, quality.plan_cascade(docs), metrics)
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < 20) | (100 * n_repeat_words > 30 * n_words)
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through a WARC archive in scratch space."""
    scratch_dir = create_scratch_folder(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), scratch_dir)
    return read_warc(spark, scratch_dir).drop("url", "html", "file")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and links at a Jaccard threshold of 0.8 on 5-word shingles."""
    return assign_similarity_classes(_load_documents(spark, data_dir), keep_text=False)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words removed per document as repeated 35-word windows, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(_load_documents(spark, data_dir))
    kept_sha256 = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", kept_sha256)


def _load_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
