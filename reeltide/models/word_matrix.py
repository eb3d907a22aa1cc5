"""A sparse review-word (document-term) matrix for iterative matrix-vector multiplication."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    pmod,
    size,
    zeroifnull,
)

from reeltide.functions.text import extract_distinct_words
from reeltide.language.scoring import TEXT_COLUMN
from reeltide.operators.sizing import choose_task_count
from reeltide.session import settings
from reeltide.sources.scratch import materialize


class WordMatrix:
    """A sparse review-word matrix, partitioned into blocks of whole reviews.

    ``entries`` has one row per review and distinct ``word``; ``length`` is the review's distinct
    word count. Entries are never reshuffled. Each iteration shuffles a word's value once to every
    block that contains the word, so no table passes through the driver.
    """

    def __init__(self, entries: DataFrame, blocks: int) -> None:
        self.entries = entries
        self._blocks = blocks
        by_word = (
            entries.select("block", "word")
            .distinct()
            .repartition("word")
            .groupBy("word")
        )
        self._routes = materialize(by_word.agg(collect_list("block").alias("blocks")))

    def pass_through_reviews(
        self, words: DataFrame, value_col: str, agg_expr: Column
    ) -> DataFrame:
        """Sum ``value_col`` per review, then aggregate those sums per word.

        Returns ``words`` plus ``agg_expr``, an aggregate over each word's ``review_sum`` values.
        """
        # The join hints stop Spark from broadcasting the smaller sides again on every iteration.
        block_values = (
            self._routes.join(words.select("word", value_col).hint("merge"), "word")
            .select(explode("blocks").alias("block"), "word", value_col)
            .repartitionById(self._blocks, "block")
        )
        joined = self.entries.join(block_values.hint("shuffle_hash"), ["block", "word"])
        review_sum = zeroifnull(
            F.sum(value_col).over(Window.partitionBy("block", "line_id"))
        )
        summed = joined.withColumn("review_sum", review_sum)
        return summed.groupBy("word").agg(agg_expr).join(words.hint("merge"), "word")


@contextmanager
def word_matrix(reviews: DataFrame) -> Iterator[WordMatrix]:
    """Yield a cached matrix of the reviews. Lost partitions are recomputed from lineage."""
    shuffle_partitions = int(
        reviews.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Use at least two blocks: Spark never co-partitions a join with a single-partition side.
    blocks = max(choose_task_count(reviews, shuffle_partitions), 2)
    entries = (
        reviews.withColumn("block", pmod(F.hash("line_id"), lit(blocks)))
        .repartitionById(blocks, "block")
        .withColumn("words", extract_distinct_words(col(TEXT_COLUMN)))
        .withColumn("length", size("words"))
        .withColumn("word", explode_outer("words"))
        .filter(col("word").isNotNull())
        .drop(TEXT_COLUMN, "words")
        .sortWithinPartitions("block", "line_id")
    )
    # A plan cached with adaptive query execution enabled loses its output partitioning.
    with settings(reviews.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        entries.persist()
    try:
        yield WordMatrix(entries, blocks)
    finally:
        entries.unpersist()
