"""Near-duplicate detection using BagMinHash LSH banding and exact weighted Jaccard similarity.

1. Exact duplicates are collapsed, so each distinct text is processed once.
2. Texts whose signatures match in a band share a bucket. The many buckets of one duplicate class are merged into a
   neighbourhood, so its texts are shuffled once rather than once per band.
3. Each task takes a bounded-size tile of a neighbourhood, computes exact similarities and emits a spanning forest
   with at most one edge per text. Candidate pairs are never materialised as rows.
4. A neighbourhood too large for one tile is hash-partitioned into tiles twice, independently, which connects a large
   class with linear work. Texts with too many unique shingles to match any other are then pruned, which eliminates
   neighbourhoods that only share a passage. Texts still outside the largest class are compared with all the others,
   block by block, so no edge between two texts in a bucket is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bag_minhash import band_keys, shingle_bags, weighted_jaccard
from riskloom.llm.components import connected_components, find_min_parents
from riskloom.llm.documents import digest, text_or_empty, join_decisions
from riskloom.llm.kernels import chunk_slices, decode_texts, to_list_array, chunked_udf
from riskloom.operators.spread import N_ROWS, lookup_join, shuffle_lookup_join
from riskloom.workspace import checkpoint

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and search settings for near-duplicate detection.

    With the default bands, the probability that a pair shares no bucket is 5e-6 at the threshold and below 1e-8 at a
    similarity of 0.85. A block holds about ``block_bytes`` of text or ``block_texts`` texts, whichever limit is reached
    first. These limits bound task memory without dropping any candidates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 40
    band_rows: int = 6
    block_bytes: int = 3 << 20
    block_texts: int = 1000


def find_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` (in rows) and ``is_duplicate`` for each input row.

    Two texts share an edge if the weighted Jaccard index of their bags of word shingles meets the threshold, and a
    class is a connected component of that graph. Its id is its minimum ``doc_id``; that document is the original, and
    the rest are duplicates. Words are split on whitespace, and ASCII letters are compared case-insensitively.

    A text shorter than a shingle only matches texts with the same words, so null, empty and blank texts form one class.
    Null ids sort last, and a class with only null ids has a null ``class_id``. Different texts with the same id are
    separate documents. Rows with the same id and text get the same result. Empty input returns no rows.
    """
    rows = _with_duplicate_classes(docs.select("doc_id", "text"), settings)
    return rows.select(
        "row.doc_id",
        F.coalesce("original.doc_id", "row.doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("original").isNotNull() & ~_is_original()).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep exactly one row, the original, per class from ``find_duplicate_classes``, preserving all columns."""
    rows = _with_duplicate_classes(docs, settings)
    originals = rows.filter(_is_original()).dropDuplicates(["doc"])
    return (
        rows.filter(F.col("original").isNull()).unionByName(originals).select("row.*")
    )


def _is_original() -> Column:
    return F.col("row.doc_id").eqNullSafe(F.col("original.doc_id")) & (
        F.col("doc") == F.col("original.doc")
    )


def _with_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Join each document to its class's ``original`` and ``class_size``, which are null for single-row classes."""
    sketches = _sketch_distinct_texts(docs, settings)
    members = _build_neighbourhoods(sketches)
    candidates = sketches.select("doc", "node", N_ROWS).join(
        members, "node", "left_semi"
    )
    keyed_texts = docs.select(
        digest(text_or_empty()).alias("doc"), text_or_empty().alias("text")
    )
    texts = checkpoint(
        lookup_join(keyed_texts, candidates, "doc", "inner")
        .select("node", "text")
        .distinct()
    )

    edges = connected_components(
        _verify(_assign_random_tiles(members), texts, settings)
    )
    multi_block_members = members.filter("n_blocks > 1")
    if not multi_block_members.isEmpty():
        tiles = _build_unmatched_tiles(
            _drop_isolated_members(multi_block_members, texts, settings), edges
        )
        edges = connected_components(edges.unionByName(_verify(tiles, texts, settings)))

    nodes = (
        sketches.drop("bands")
        .join(edges, "node", "left")
        .withColumn("root", F.coalesce("parent", "node"))
    )
    nodes = checkpoint(
        nodes.select("doc", "doc_id", "root", F.col(N_ROWS).alias("n_copies"))
    )
    classes = nodes.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "doc")).alias(
            "original"
        ),
        F.sum("n_copies").alias("class_size"),
        F.count("*").alias(N_ROWS),
    )
    class_members = lookup_join(
        nodes, classes.filter("class_size > 1"), "root", "inner"
    )
    decisions = class_members.select(
        "doc", "original", "class_size", F.col("n_copies").alias(N_ROWS)
    )
    return join_decisions(docs, decisions, digest(text_or_empty()), width="2")


def _sketch_distinct_texts(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return one row per distinct text with its ``node`` id, LSH ``bands`` and ``load`` as a fraction of a block."""

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        keys = band_keys(
            shingle_bags(decode_texts(texts), settings.shingle_words),
            settings.n_bands,
            settings.band_rows,
        )
        return to_list_array(
            keys.reshape(-1), np.arange(len(texts) + 1) * settings.n_bands
        )

    text = text_or_empty()
    load = F.greatest(
        F.octet_length(text) / settings.block_bytes, F.lit(1 / settings.block_texts)
    )
    sketches = docs.select(
        "doc_id",
        digest(text).alias("doc"),
        load.alias("load"),
        chunked_udf(compute_band_keys, "array<long>")(text).alias("bands"),
    )
    texts = sketches.groupBy("doc", "load", "bands").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias(N_ROWS)
    )
    return checkpoint(texts.withColumn("node", F.monotonically_increasing_id()))


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return the members and ``n_blocks`` of each neighbourhood (``hood``). Shared buckets are never split.

    A bucket's anchor is its minimum node, and the bucket is assigned to the neighbourhood of that node's own minimum
    anchor. A single hop groups a duplicate class without letting chains of weak similarity merge the whole corpus.
    """
    banded = sketches.select("node", "load", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("node").alias("parent"), F.count("*").alias(N_ROWS)
    )
    anchor_edges = shuffle_lookup_join(
        banded, buckets.filter(F.col(N_ROWS) > 1), "band", "inner"
    )
    anchor_edges = checkpoint(anchor_edges.select("node", "load", "parent").distinct())
    assignments = find_min_parents(anchor_edges).withColumnsRenamed(
        {"vertex": "parent", "lowest": "hood"}
    )
    members = checkpoint(
        lookup_join(anchor_edges, assignments, "parent")
        .select("hood", "node", "load")
        .distinct()
    )
    sizes = members.groupBy("hood").agg(
        F.ceil(F.sum("load")).alias("n_blocks"), F.count("*").alias(N_ROWS)
    )
    return lookup_join(members, sizes, "hood").drop(N_ROWS)


def _assign_block(n_blocks_col: str, salt: Column | int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(salt)), F.col(n_blocks_col))


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Assign a small neighbourhood to one tile, and hash-partition a large one into tiles with two different salts."""
    salted = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("n_blocks", F.lit(2))))
    )
    return salted.select(
        "node",
        F.xxhash64("hood", "deal", _assign_block("n_blocks", F.col("deal"))).alias(
            "tile"
        ),
    )


def _drop_isolated_members(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop members that share too few shingles with the rest of their neighbourhood to reach the threshold."""

    def compute_shingle_fractions(batches):
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                bags = shingle_bags(
                    decode_texts(batch["text"][chunk]), settings.shingle_words
                )
                key_columns = {
                    name: batch[name][chunk].take(bags.owner)
                    for name in ("hood", "node")
                }
                fractions = (
                    bags.weight / np.bincount(bags.owner, bags.weight)[bags.owner]
                )
                yield pa.record_batch(
                    {
                        **key_columns,
                        "shingle": bags.element.view(np.int64),
                        "share": fractions,
                    }
                )

    isolated = (
        members.join(texts, "node")
        .mapInArrow(
            compute_shingle_fractions,
            "hood long, node long, shingle long, share double",
        )
        .groupBy("hood", "shingle")
        .agg(
            F.count("*").alias("n_owners"),
            F.min("node").alias("node"),
            F.min("share").alias("share"),
        )
        .filter("n_owners = 1")
        .groupBy("hood", "node")
        .agg(F.sum("share").alias("unshared"))
        .filter(F.col("unshared") > 1 - settings.threshold + _ROUNDING_TOLERANCE)
    )
    return members.join(isolated, ["hood", "node"], "left_anti")


def _build_unmatched_tiles(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside its neighbourhood's largest class with every other member."""
    members = checkpoint(
        members.join(edges, "node", "left").withColumn(
            "root", F.coalesce("parent", "node")
        )
    )
    classes = members.groupBy("hood", "root").agg(
        F.sum("load").alias("load"), F.count("*").alias(N_ROWS)
    )
    neighbourhoods = classes.groupBy("hood").agg(
        F.max_by("root", "load").alias("largest"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_stray_blocks"),
        F.ceil(F.max("load")).alias("n_settled_blocks"),
        F.sum(N_ROWS).alias(N_ROWS),
    )
    members = lookup_join(
        members, neighbourhoods.filter("n_stray_blocks > 0"), "hood", "inner"
    )

    is_unmatched = F.col("root") != F.col("largest")
    n_unmatched_blocks = F.col("n_stray_blocks")
    block_id = F.when(is_unmatched, _assign_block("n_stray_blocks")).otherwise(
        n_unmatched_blocks + _assign_block("n_settled_blocks")
    )
    n_paired_blocks = n_unmatched_blocks + F.when(
        is_unmatched, F.col("n_settled_blocks")
    ).otherwise(0)
    block_pairs = members.withColumn("own", block_id).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    return block_pairs.select(
        "node",
        F.xxhash64("hood", F.least("own", "other"), F.greatest("own", "other")).alias(
            "tile"
        ),
    )


def _verify(
    tiles: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute exact similarities within each tile and return an edge from each node to its component root."""

    def compute_tile_edges(tile):
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        tile_texts = tile["text"].combine_chunks()
        bags = [
            shingle_bags(decode_texts(tile_texts[chunk]), settings.shingle_words)
            for chunk in chunk_slices(tile_texts)
        ]
        adjacency = weighted_jaccard(bags) >= settings.threshold
        return pa.table({"node": nodes, "parent": nodes[_component_roots(adjacency)]})

    return (
        tiles.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(compute_tile_edges, "node long, parent long")
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of a symmetric adjacency matrix, the lowest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
