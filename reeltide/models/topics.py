"""The themes that reviews are about, and each film's mix of them before and after release.

A review of a few words says too little about its theme, so a document here is all of a film's
reviews on one side of its release. Every word takes part. Words are hashed into a fixed number of
buckets and their counts are damped, which bounds both the model and the document of even the most
reviewed film.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lit,
    log,
    log2,
    pmod,
    posexplode,
    when,
)

from reeltide.films.catalog import get_first_release_dates
from reeltide.functions.text import extract_distinct_words
from reeltide.functions.times import before_release
from reeltide.language.scoring import TEXT_COLUMN
from reeltide.models.lda import fit_topics, with_topic_distribution
from reeltide.operators.joins import lookup_join
from reeltide.operators.picking import filter_without_pushdown, top_n_per_key
from reeltide.operators.sizing import fits_one_task, spread
from reeltide.sources.scratch import materialize

_DOCUMENT_KEYS = ("movie_title", "period")
_RESULT_SCHEMA = (
    "movie_title string, period string, topic_id int, top_words string, share double"
)

# Counts are whole and at least 1, so the most telling words count this many times the least.
_WEIGHT_LEVELS = 30


def discover_topics(
    reviews: DataFrame,
    catalog: DataFrame,
    topics: int = 10,
    buckets: int = 2**15,
    steps: int = 15,
    top_words: int = 8,
) -> DataFrame:
    """Per dated title and period, ``before`` or ``after``, the ``share`` of each LDA topic.

    The shares add up to 1, and a period without any word has no rows. The model takes exactly
    ``steps`` passes over the films.
    """
    uses = materialize(_extract_word_occurrences(reviews, catalog))
    if uses.isEmpty():
        return reviews.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    weighted = materialize(_with_term_weights(uses, buckets))

    films = materialize(
        spread(_vectorize_documents(weighted, ["movie_title"], buckets))
    )
    # Every step draws from all films, so next to nothing of the step before needs to be kept.
    matrix = fit_topics(
        films,
        topics,
        steps,
        learning_offset=1.0,
        learning_decay=0.01,
        topic_concentration=1.0,
        seed=0,
    )
    names = _get_topic_top_words(matrix, weighted, top_words)
    shares = posexplode("shares").alias("topic_id", "share")
    return (
        with_topic_distribution(
            spread(_vectorize_documents(weighted, _DOCUMENT_KEYS, buckets)), matrix
        )
        .select(*_DOCUMENT_KEYS, shares)
        .select(
            *_DOCUMENT_KEYS,
            "topic_id",
            get(lit(names), "topic_id").alias("top_words"),
            "share",
        )
    )


def _extract_word_occurrences(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    early = before_release(col("review_time"), col("release_date"))
    dated = lookup_join(reviews, get_first_release_dates(catalog), ["movie_title"])
    placed = filter_without_pushdown(
        dated.withColumn("early", early), col("early").isNotNull()
    )
    return (
        spread(
            placed.withColumn("period", when(col("early"), "before").otherwise("after"))
        )
        .select(
            *_DOCUMENT_KEYS,
            explode(extract_distinct_words(col(TEXT_COLUMN))).alias("word"),
        )
        .groupBy(*_DOCUMENT_KEYS, "word")
        .agg(F.count("*").alias("uses"))
    )


def _with_term_weights(uses: DataFrame, buckets: int) -> DataFrame:
    """Give each use a positive ``weight``, and its word a numeric ``term`` and that one's bucket.

    A theme's words are those that several films come back to, but that not all films share. Names,
    passing mentions and common words weigh little.
    """
    all_films = uses.select(count_distinct("movie_title")).scalar()
    films = col("films")
    recurrences = col("recurrences")
    rarity = log((all_films + 1) / films) / log(all_films + 1)
    loyalty = (greatest(recurrences - 1, lit(0)) + 0.1) / (films + 5)
    words = (
        uses.groupBy("word", "movie_title")
        .agg((F.sum("uses") > 1).alias("recurs"))
        .groupBy("word")
        .agg(F.count("*").alias("films"), count_if("recurs").alias("recurrences"))
        .select("word", (rarity * loyalty).alias("merit"))
    )
    words = words if fits_one_task(words) else materialize(words)
    merit = col("merit") / words.select(F.max("merit")).scalar()
    term = F.hash("word")
    return lookup_join(uses, words, ["word"]).select(
        *_DOCUMENT_KEYS,
        "word",
        term.alias("term"),
        # HashingTF hashes an integer as this function does.
        pmod(F.hash(term), lit(buckets)).alias("bucket"),
        (log2(col("uses") + 1) * merit).alias("weight"),
    )


def _vectorize_documents(
    weighted: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    count = ceil(log2(F.sum("weight") + 1) * _WEIGHT_LEVELS).cast("int")
    terms = array_repeat(F.min("term"), count).alias("terms")
    filled = weighted.groupBy(*keys, "bucket").agg(terms)
    documents = filled.groupBy(*keys).agg(flatten(collect_list("terms")).alias("terms"))
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=buckets)
    return hashing.transform(documents).drop("terms")


def _get_topic_top_words(
    matrix: np.ndarray, weighted: DataFrame, top_words: int
) -> list[str]:
    """Each topic's top words: a word's weight is split among the topics as its bucket's is."""
    splits = {
        "bucket": np.arange(len(matrix)),
        "split": list(matrix / matrix.sum(axis=1)[:, None]),
    }
    scores = (
        weighted.groupBy("word", "bucket")
        .agg(F.sum("weight").alias("weight"))
        .join(
            broadcast(weighted.sparkSession.createDataFrame(pa.table(splits))), "bucket"
        )
        .select("word", "weight", posexplode("split").alias("topic_id", "part"))
    )
    order = [(col("weight") * col("part")).desc(), "word"]
    best = top_n_per_key(scores, ["topic_id"], order, top_words)
    ranked = sorted(best.select("topic_id", "place", "word").collect())
    return [
        " ".join(w for t, _, w in ranked if t == topic)
        for topic in range(matrix.shape[1])
    ]
