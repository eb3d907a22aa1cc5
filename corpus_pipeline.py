"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix."""

from pyspark.sql import DataFrame, SparkSession

from reeltide.llm import stages
from reeltide.sources.scratch import RollingCheckpoint, short_lived_scratch

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("personal_data", stages.redact),
    ("mixing", stages.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return one row per document copy in the mix.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``. Its scratch
    tables and its input are then deleted, so at most two versions of the corpus are stored.
    """
    docs = stages.read_corpus_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        with short_lived_scratch():
            docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
