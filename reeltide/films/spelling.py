"""Fuzzy matching of review titles that differ from the catalog by case, whitespace or one edit."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    least,
    length,
    lit,
    lower,
    octet_length,
    overlay,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    struct,
    transform,
    when,
    zeroifnull,
)

from reeltide.films.catalog import get_distinct_titles
from reeltide.functions.text import WHITESPACE_PATTERN
from reeltide.operators.joins import lookup_join
from reeltide.operators.sizing import spread
from reeltide.reviews.typed import filter_titled

# Sentinel characters for patterns. Normalized titles have no whitespace, so these can't collide.
_WILDCARD = " "
_DIGEST_MARKER = "\t"


def match_unlisted_titles(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the closest catalog titles within edit distance 1 for each unmatched reviewed title.

    Titles are joined on patterns to avoid pairwise comparison. A pattern is a normalized title,
    unchanged or with one character wildcarded or deleted. The catalog is counted per pattern before
    the join, and each closest title matches exactly one pattern, so the counts can be summed.
    """
    catalog_titles = get_distinct_titles(catalog)
    pattern_index = (
        _with_normalized_title(catalog_titles)
        .select(
            "movie_title",
            explode(_build_index_patterns(col("folded"))).alias("pattern"),
        )
        .groupBy("pattern")
        .agg(
            F.min("movie_title").alias("catalog_title"), count("*").alias("candidates")
        )
    )
    review_counts = (
        filter_titled(reviews).groupBy("movie_title").agg(count("*").alias("reviews"))
    )
    query_patterns = _with_normalized_title(
        review_counts.join(catalog_titles, "movie_title", "left_anti")
    ).select(
        "movie_title",
        "reviews",
        posexplode(_build_query_patterns(col("folded"))).alias("pattern_no", "pattern"),
    )
    distance = least("pattern_no", lit(1)).alias("distance")
    match = struct("distance", "catalog_title", "candidates")
    return (
        lookup_join(query_patterns, pattern_index, ["pattern"], "left")
        .groupBy("movie_title", "reviews", distance)
        .agg(
            F.min("catalog_title").alias("catalog_title"),
            F.sum("candidates").alias("candidates"),
        )
        .groupBy("movie_title", "reviews")
        .agg(F.min(when(col("candidates") > 0, match)).alias("best"))
        .select(
            "movie_title",
            "reviews",
            "best.catalog_title",
            "best.distance",
            zeroifnull("best.candidates").alias("candidates"),
        )
    )


def _with_normalized_title(titles: DataFrame) -> DataFrame:
    """Add ``folded``: the NFC-normalized, lowercased title with whitespace removed."""

    @arrow_udf("string")
    def normalize_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string()
        )

    normalized_title = regexp_replace(
        lower(normalize_nfc("movie_title")), WHITESPACE_PATTERN, ""
    )
    return spread(titles).withColumn("folded", normalized_title)


def _build_index_patterns(title: Column) -> Column:
    """Build a catalog title's patterns for an exact match, one substitution or one deletion."""
    deletion_patterns = transform(
        _generate_edit_variants(title, ""),
        lambda text: concat(lit(_DIGEST_MARKER), text),
    )
    return transform(
        concat(
            array(title), _generate_edit_variants(title, _WILDCARD), deletion_patterns
        ),
        _hash_long_pattern,
    )


def _build_query_patterns(title: Column) -> Column:
    """Build lookup patterns: the exact match first, then substitution, deletion and insertion."""
    insertion_patterns = array(concat(lit(_DIGEST_MARKER), title))
    patterns = concat(
        array(title),
        _generate_edit_variants(title, _WILDCARD),
        _generate_edit_variants(title, ""),
        insertion_patterns,
    )
    return transform(patterns, _hash_long_pattern)


def _generate_edit_variants(title: Column, replacement: str) -> Column:
    """Return the distinct strings formed by replacing one character with ``replacement``."""
    positions = array_remove(sequence(lit(0), length(title)), 0)
    return array_distinct(
        transform(
            positions, lambda position: overlay(title, lit(replacement), position, 1)
        )
    )


def _hash_long_pattern(pattern: Column) -> Column:
    """Replace a long pattern with its SHA-256 hash to limit shuffle size for very long titles."""
    return when(octet_length(pattern) < 64, pattern).otherwise(sha2(pattern, 256))
