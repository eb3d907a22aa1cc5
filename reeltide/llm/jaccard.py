"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

``chosen_path`` finds candidate clusters, and this module verifies them exactly without
materializing pairs. Each clustered text is assigned to one *block* of bounded size, along with its
likely matches. Two blocks that share a cluster form a *tile*, which is compared in a single task.
Each pair belongs to one tile no matter how many runs found it, so tiles only need to return link
counts and spanning trees.

A very large group of near duplicates would need a quadratic number of tiles, so its texts are first
compared with a pivot. Those close to the pivot form the *core*: they are known to be in the same
class and are never compared with each other in a tile.

Blocks and tiles are planned from digests and lengths. Full texts are joined in only for comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from reeltide.llm.chosen_path import ChosenPathConfig, find_clusters
from reeltide.llm.frames import pack_rows, row_text, unpack_rows
from reeltide.llm.shingles import Shingles, label_connected_components
from reeltide.llm.words import WORD_PATTERN
from reeltide.operators.components import connected_components
from reeltide.operators.joins import lookup_join
from reeltide.operators.sizing import spread
from reeltide.operators.thinning import split_by_bloom_filter
from reeltide.sources.scratch import materialize

BLOCK_BYTES = 2**22

# Even a short text occupies a row and a column of its tile's similarity matrix.
_MIN_TEXT_BYTES = 2**13
_EPSILON = 1e-12


def assign_similarity_classes(
    docs_df: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    block_bytes: int = BLOCK_BYTES,
    *,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other rows similar to each row.

    A class is a connected component of the similarity graph, identified by its minimum non-null
    ``doc_id``. Every link is verified exactly, and the threshold is inclusive.

    Null, empty and blank texts never match. A text shorter than a shingle counts as one shingle,
    and long texts are not truncated. Duplicate rows link to each other. Other columns pass through
    unless they share a result column's name, and empty input produces empty output.

    With ``keep_text=False``, the output omits ``text``. This is cheaper than dropping it afterwards:
    the other columns are materialized once, and joining the classes back reads and shuffles no text.
    """
    packed_df = _pack_with_digest(docs_df)
    if not keep_text:
        packed_df = materialize(
            packed_df.withColumn("row", col("row").dropFields("text"))
        )
    classes_df = _compute_classes(
        docs_df,
        packed_df,
        config,
        block_bytes,
        core_similarity=(1 + config.threshold) / 2,
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        packed_df.drop("bytes"), classes_df, ["digest"]
    )
    joined_df = lookup_join(candidates_df, classes_df, ["digest"], "left")
    return unpack_rows(
        joined_df.unionByName(unmatched_df, allowMissingColumns=True),
        class_id=coalesce("class_id", "row.doc_id"),
        n_links=zeroifnull("n_links"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one row per class (see ``assign_similarity_classes``), leaving the columns unchanged.

    The row with the lowest ``doc_id`` is kept, with nulls sorted last. Ties, including duplicate
    rows, are broken by a hash of the row's contents. Rows without words are always kept.
    """
    packed_df = _pack_with_digest(docs_df)
    # Link counts aren't needed here, so any text linked to the pivot can go in the core.
    classes_df = _compute_classes(
        docs_df, packed_df, config, block_bytes, core_similarity=config.threshold
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        packed_df.drop("bytes"), classes_df, ["digest"]
    )
    flagged_df = lookup_join(
        candidates_df, classes_df.select("digest", "stays"), ["digest"], "left"
    )
    sort_key = _build_id_sort_key(
        col("row.doc_id"), xxhash64(col("row").cast("string"))
    )
    canonical_df = (
        flagged_df.filter("stays")
        .groupBy("digest")
        .agg(min_by("row", sort_key).alias("row"))
    )
    unique_df = (
        flagged_df.filter("stays is null").drop("stays").unionByName(unmatched_df)
    )
    return unpack_rows(unique_df.unionByName(canonical_df))


def _pack_with_digest(docs_df: DataFrame) -> DataFrame:
    """Pack rows and add each text's MD5 ``digest`` and size in ``bytes`` (null if it has no words)."""
    text_bytes = when(row_text().rlike(WORD_PATTERN), octet_length(row_text()))
    return pack_rows(docs_df).withColumns(
        {"digest": unhex(md5(row_text())), "bytes": text_bytes}
    )


def _build_id_sort_key(doc_id: Column, tie_break: Column) -> Column:
    return struct(doc_id.isNull(), doc_id.alias("doc_id"), tie_break.alias("tie_break"))


def _compute_classes(
    docs_df: DataFrame,
    packed_df: DataFrame,
    config: ChosenPathConfig,
    block_bytes: int,
    core_similarity: float,
) -> DataFrame:
    """Compute the class, link count and canonical flag (``stays``) of each duplicated or clustered text.

    ``packed_df`` is ``docs_df`` packed with digests, with or without the text field.
    """
    nonblank_df = _pack_with_digest(spread(docs_df.select("text"))).dropna(
        subset="bytes"
    )
    clusters_df = materialize(
        find_clusters(nonblank_df.drop("bytes"), config).distinct()
    )
    candidates_df = _get_candidate_texts(packed_df.dropna(subset="bytes"), clusters_df)
    clustered_df = candidates_df.dropna(subset="home")
    texts_df = _pack_with_digest(docs_df.select("text")).select(
        "digest", row_text().alias("text")
    )
    filtered_texts_df, _ = split_by_bloom_filter(texts_df, clustered_df, ["digest"])
    texts_df = materialize(filtered_texts_df)
    blocks_df = _assign_blocks(
        clustered_df, texts_df, config, block_bytes, core_similarity
    )
    edges_df = _compare_tiles(
        _assign_tiles(blocks_df, clusters_df, texts_df), config
    ).unionByName(_compute_core_links(blocks_df))
    edges_df = materialize(edges_df)

    roots_df = connected_components(edges_df.select("digest", "parent")).toDF(
        "digest", "root"
    )
    link_counts_df = edges_df.groupBy("digest").agg(F.sum("links").alias("links"))
    members_df = candidates_df.join(
        roots_df.join(link_counts_df, "digest"), "digest", "left"
    ).select(
        "digest",
        _build_id_sort_key(col("first_id"), col("digest")).alias("order"),
        coalesce("root", "digest").alias("root"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    members_df = materialize(members_df)
    canonical_df = members_df.groupBy("root").agg(F.min("order").alias("first"))
    is_canonical = (col("first.tie_break") == col("digest")).alias("stays")
    classes_df = lookup_join(members_df, canonical_df, ["root"]).withColumn(
        "class_id", col("first.doc_id")
    )
    return materialize(classes_df.select("digest", "class_id", "n_links", is_canonical))


def _get_candidate_texts(packed_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Return one row per duplicated or clustered text. ``home`` is the leader of its largest cluster."""
    primary_clusters_df = clusters_df.groupBy("digest").agg(
        F.max(struct("size", "leader"))["leader"].alias("home"),
        F.sum("size").alias("company"),
    )
    counts_df = packed_df.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min("row.doc_id").alias("first_id"),
        F.max("bytes").alias("bytes"),
    )
    return materialize(
        counts_df.join(primary_clusters_df, "digest", "left").filter(
            "copies > 1 or home is not null"
        )
    )


def _join_text(df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join ``text`` onto each row by digest. Texts ruled out by a Bloom filter skip the shuffle."""
    candidates_df, _ = split_by_bloom_filter(texts_df, df, ["digest"])
    return candidates_df.dropDuplicates(["digest"]).join(df, "digest")


def _assign_blocks(
    clustered_df: DataFrame,
    texts_df: DataFrame,
    config: ChosenPathConfig,
    block_bytes: int,
    core_similarity: float,
) -> DataFrame:
    """Add each text's ``part`` (core or remainder of its ``home`` group) and that part's block count."""
    total_bytes = F.sum(greatest("bytes", lit(_MIN_TEXT_BYTES)))
    num_blocks = least(ceil(total_bytes / block_bytes), count("*")).alias("blocks")
    pivot_digest = F.max(struct("company", "copies", "digest"))["digest"]
    pivots_df = (
        clustered_df.groupBy("home")
        .agg(pivot_digest.alias("pivot"), num_blocks)
        .filter("blocks > 1")
    )
    pivots_df = materialize(pivots_df.drop("blocks"))
    part_id = xxhash64("home", "pivot")
    if pivots_df.isEmpty():
        clustered_df = clustered_df.withColumn("pivot", lit(None).cast("binary"))
        return clustered_df.withColumns(
            {"part": part_id, "blocks": lit(1).cast("bigint")}
        )

    @arrow_udf("double")
    def similarity(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        def compute_jaccard(*pair: str) -> float:
            return Shingles.of(pa.array(pair), config.shingle_words).similarities()[
                0, 1
            ]

        pairs = zip(texts.to_pylist(), pivots.to_pylist(), strict=True)
        return pa.array(
            [compute_jaccard(text, pivot) for text, pivot in pairs], pa.float64()
        )

    large_groups_df = lookup_join(
        clustered_df.select("digest", "home"), pivots_df, ["home"]
    ).drop("home")
    large_groups_df = materialize(_join_text(large_groups_df, texts_df))
    pivot_texts_df = large_groups_df.filter("digest = pivot").select(
        "pivot", col("text").alias("pivot_text")
    )
    pivot_pairs_df = lookup_join(
        large_groups_df, materialize(pivot_texts_df), ["pivot"]
    )
    cores_df = pivot_pairs_df.filter(
        similarity("text", "pivot_text") >= core_similarity - _EPSILON
    )
    parts_df = clustered_df.join(
        materialize(cores_df.select("digest", "pivot")), "digest", "left"
    )
    parts_df = materialize(parts_df.withColumn("part", part_id))
    block_counts_df = materialize(
        parts_df.groupBy("part").agg(num_blocks).filter("blocks > 1")
    )
    return lookup_join(parts_df, block_counts_df, ["part"], "left").fillna(
        {"blocks": 1}
    )


def _compute_core_links(blocks_df: DataFrame) -> DataFrame:
    """Count the links within each core without comparing its texts.

    By the triangle inequality, texts within half the maximum Jaccard distance of a pivot are all linked.
    """
    cores_df = blocks_df.dropna(subset="pivot").select("digest", "pivot", "copies")
    core_sizes_df = cores_df.groupBy("pivot").agg(F.sum("copies").alias("rows"))
    link_count = (col("rows") - col("copies")).alias("links")
    return lookup_join(cores_df, core_sizes_df, ["pivot"]).select(
        "digest", link_count, col("pivot").alias("parent")
    )


def _assign_tiles(
    blocks_df: DataFrame, clusters_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Replicate each text to the tiles pairing its block with every block of the parts its clusters span."""
    parts_df = blocks_df.select("digest", struct("part", "blocks").alias("other"))
    cluster_parts_df = (
        clusters_df.join(parts_df, "digest").select("cluster", "other").distinct()
    )
    target_parts_df = lookup_join(clusters_df, cluster_parts_df, ["cluster"]).select(
        "digest", "other"
    )
    is_same_core = col("pivot").isNotNull() & (col("part") == col("other.part"))
    comparisons_df = blocks_df.join(
        target_parts_df.repartition("digest").distinct(), "digest"
    ).filter(~is_same_core)
    comparisons_df = materialize(
        comparisons_df.select("digest", "copies", "part", "blocks", "other")
    )
    comparisons_df = _join_text(comparisons_df, texts_df)

    own_block = xxhash64("part", pmod(xxhash64("digest"), "blocks"))
    block_index = explode(sequence(lit(0), col("other.blocks") - 1))
    other_block = xxhash64("other.part", "number")
    return comparisons_df.withColumn("number", block_index).select(
        least(own_block, other_block).alias("left"),
        greatest(own_block, other_block).alias("right"),
        (own_block <= other_block).alias("is_left"),
        (own_block >= other_block).alias("is_right"),
        "digest",
        "copies",
        "text",
    )


def _compare_tiles(tiles_df: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Compare texts within each tile, returning each linked text's link count and component parent."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("digest")
        shingles = Shingles.of(tile["text"].combine_chunks(), config.shingle_words)
        pair_mask = np.outer(tile["is_left"].to_numpy(), tile["is_right"].to_numpy())
        adjacency = (shingles.similarities() >= config.threshold - _EPSILON) & (
            pair_mask | pair_mask.T
        )
        columns = {
            "digest": tile["digest"],
            "links": adjacency @ tile["copies"].to_numpy(),
            "parent": tile["digest"].take(label_connected_components(adjacency)),
        }
        return pa.table(columns).filter(adjacency.any(axis=1))

    schema = "digest binary, links bigint, parent binary"
    return tiles_df.groupBy("left", "right").applyInArrow(compare_tile, schema)
