"""Unsupervised segmentation of Korean words into stem and particle, learned from the reviews.

Korean attaches particles to words, so ``최고에서`` does not match the lexicon entry ``최고``. A suffix
is inferred to be a particle when it follows many different stems that are also words. After one
pass over the reviews, all processing runs on the table of distinct words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    max_by,
    right,
    sequence,
    struct,
)

from reeltide.functions.text import HANGUL_SYLLABLE_PATTERN, extract_words
from reeltide.language.lexicon import Lexicon
from reeltide.language.scoring import TEXT_COLUMN
from reeltide.operators.joins import lookup_join
from reeltide.operators.sizing import spread
from reeltide.sources.scratch import materialize


def segment_words(
    reviews: DataFrame,
    lexicon: DataFrame,
    min_stem_length: int = 2,
    max_particle_length: int = 3,
) -> DataFrame:
    """Split each Hangul word into ``stem`` and optional ``particle``, with the stem's lexicon entry.

    A word is split only if its stem also occurs on its own, with another particle or in the
    lexicon. If several splits qualify, the stem with the most forms is chosen, then the one with
    the most occurrences. Words in the lexicon are never split. A particle has at most
    ``max_particle_length`` syllables and a stem at least ``min_stem_length``: nearly every single
    syllable is a word, so shorter stems mostly produce spurious splits.
    """
    known_words = materialize(_collect_known_words(reviews, lexicon))
    candidate_splits = _generate_suffix_splits(
        known_words, min_stem_length, max_particle_length
    )
    particles = materialize(_infer_particles(known_words, candidate_splits))
    particle_splits = lookup_join(
        candidate_splits, particles.select("particle"), ["particle"]
    )
    word_forms = particle_splits.unionByName(
        known_words.withColumn("stem", col("word")), allowMissingColumns=True
    )
    stem_stats = word_forms.groupBy("stem").agg(
        count("*").alias("forms"), F.sum("occurrences").alias("stem_occurrences")
    )
    is_split = col("particle").isNotNull()
    ranking_key = struct(is_split, "forms", "stem_occurrences", "stem")
    best_segments = (
        lookup_join(word_forms, stem_stats, ["stem"])
        .filter(~is_split | ((col("forms") > 1) & ~col("listed")))
        .filter(col("occurrences") > 0)
        .groupBy("word", "occurrences")
        .agg(*[max_by(name, ranking_key).alias(name) for name in ("stem", "particle")])
    )
    entries = lexicon.select(col("token").alias("stem"), "kind", "weight")
    return lookup_join(best_segments, entries, ["stem"], "left").select(
        "word", "stem", "particle", "occurrences", "kind", "weight"
    )


def build_inflected_lexicon(lexicon: DataFrame, segments: DataFrame) -> DataFrame:
    """Extend the lexicon with an entry for each inflected form of its words found in the reviews."""
    inflected = segments.filter(col("particle").isNotNull() & col("kind").isNotNull())
    return lexicon.unionByName(
        inflected.select(col("word").alias("token"), "kind", "weight")
    )


def expand_lexicon_with_inflections(lexicon: Lexicon, reviews: DataFrame) -> Lexicon:
    """Build a lexicon that includes these reviews' inflected forms, for labelling by stem."""
    segments = segment_words(reviews, lexicon.table)
    return Lexicon(materialize(build_inflected_lexicon(lexicon.table, segments)))


def _collect_known_words(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    review_words = spread(reviews).select(
        explode(extract_words(col(TEXT_COLUMN))), lit(1), lit(False)
    )
    lexicon_words = lexicon.select("token", lit(0), lit(True))
    return (
        review_words.union(lexicon_words)
        .toDF("word", "occurrences", "listed")
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("occurrences"), bool_or("listed").alias("listed")
        )
        .filter(col("word").rlike(rf"\A{HANGUL_SYLLABLE_PATTERN}+\z"))
    )


def _generate_suffix_splits(
    known_words: DataFrame, min_stem_length: int, max_particle_length: int
) -> DataFrame:
    """Generate every stem and suffix split of each word within the length limits."""
    stem_length = length("word") - col("cut")
    return (
        known_words.withColumn(
            "cut", explode(sequence(lit(1), lit(max_particle_length)))
        )
        .filter(stem_length >= min_stem_length)
        .withColumns(
            {"stem": left("word", stem_length), "particle": right("word", "cut")}
        )
        .drop("cut")
    )


def _infer_particles(
    known_words: DataFrame,
    candidate_splits: DataFrame,
    min_stems: int = 5,
    min_share: float = 0.005,
    min_precision: float = 0.1,
) -> DataFrame:
    """Select suffixes whose stems are known words often enough, by both count and proportion."""
    attested_stems = known_words.select(
        col("word").alias("stem"), lit(True).alias("attested")
    )
    suffix_stats = (
        lookup_join(candidate_splits, attested_stems, ["stem"], "left")
        .groupBy("particle")
        .agg(count("attested").alias("stems"), count("*").alias("words"))
    )
    total_stems = suffix_stats.select(F.sum("stems")).scalar()
    return (
        suffix_stats.withColumn("precision", col("stems") / col("words"))
        .filter(col("stems") >= greatest(lit(min_stems), min_share * total_stems))
        .filter(col("precision") >= min_precision)
        .drop("words")
    )
