"""Mix sources to target weights using systematic sampling.

All documents in a source have the same expected number of copies: the source's target divided by its size. A random
offset is added to the cumulative sum of these expectations within each source, and a document is emitted once for each
integer that its interval of the sum crosses. Its copy count is therefore always its expectation rounded down or up.
Documents are sorted by size, which keeps each source's sampled word count within one document of its target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import double_array, string_array
from riskloom.functions.randomness import SEED, seeded_hash
from riskloom.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    join_decisions,
)
from riskloom.operators.ordering import with_positions, with_row_number
from riskloom.operators.spread import N_ROWS, lookup_join
from riskloom.workspace import checkpoint

# Expected copies are summed in fixed point with this many fractional bits, so summation order cannot affect the result.
FRACTION_BITS = 24

Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights cannot be negative.")

    def with_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.map_from_arrays(
            string_array(weights), double_array(weights.values())
        )
        return sources.withColumn(
            "weight",
            F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default)),
        )

    return with_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""

    def with_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "place",
        )
        weight = double_array(weights)[
            ((F.col("place") - 1) % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("unnamed", "place")

    return with_weights


def with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate ``share`` of all words by ``weight``, capping each source at ``max_repeats`` times its ``source_size``.

    The excess from capped sources is redistributed to the others by weight until no source exceeds its cap.
    """
    sources = checkpoint(sources)
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = (
            share * total_words - (capped_words or 0.0)
        ) / uncapped_weight
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Return the number of ``copies`` to sample per document, with its ``size`` and its source's size and ``target``.

    Sizes are word counts. Null is treated as a regular source. Null or blank text has size 0 and is never sampled. Rows
    with the same id, source and text are grouped as one document: ``n_rows`` counts them, all contribute to the source
    size, and each is sampled ``copies`` times. The plan is deterministic given the rows and the seed. Empty input
    returns an empty plan.
    """
    doc_sizes = docs.select(
        document_key("source").alias("doc"),
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    distinct_docs = checkpoint(
        doc_sizes.groupBy("doc", "origin", "size").agg(F.count("*").alias("repeats"))
    )
    combined_size = F.col("size") * F.col("repeats")
    sources = distinct_docs.groupBy("origin").agg(
        F.sum(combined_size).alias("source_size"), F.count("*").alias(N_ROWS)
    )
    targets = with_targets(
        weighting(sources.withColumn("source", F.col("origin.source"))),
        share,
        max_repeats,
    )

    scale = 1 << FRACTION_BITS
    expected = F.when(
        F.col("size") > 0, F.round(F.col("target") / F.col("source_size") * scale)
    ).otherwise(0)
    sort_key = F.struct(
        combined_size.alias("size"),
        seeded_hash(F.col("doc"), seed, "mix order").alias("draw"),
        "doc",
    )
    sampling_frame = lookup_join(
        distinct_docs, targets, "origin", width="1 + coalesce(length(source), 0) div 32"
    ).select(
        "source",
        "size",
        "repeats",
        "source_size",
        "target",
        expected.cast("long").alias("n"),
        sort_key.alias("place"),
    )
    start = F.col("n_before") + F.pmod(
        seeded_hash(F.col("source"), seed, "mix offset"), F.lit(scale)
    )
    n_copies = F.shiftright(start + F.col("n"), FRACTION_BITS) - F.shiftright(
        start, FRACTION_BITS
    )
    return with_positions(sampling_frame, ["source"], "place").select(
        F.col("place.doc.id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        n_copies.alias("copies"),
        F.col("repeats").alias(N_ROWS),
        "place.doc",
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Emit each row once per copy in ``plan_mix``, numbered from 1 in ``copy`` (overwritten if it already exists)."""
    plan = (
        plan_mix(docs, weighting, share, max_repeats, seed)
        .filter("copies > 0")
        .select("doc", "copies", N_ROWS)
    )
    sampled = join_decisions(docs.drop("copy"), plan, document_key("source")).filter(
        "copies > 0"
    )
    return sampled.select(
        "row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    )
