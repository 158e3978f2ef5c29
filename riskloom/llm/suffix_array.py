"""Build a suffix array with longest common prefixes (LCP) over many sequences, using built-in Spark operations.

The input has one row per symbol: the sequence's ``doc`` and ``version``, the symbol's ``position`` in it and the
orderable ``symbol``. A gap in the positions ends a contiguous run (``stretch``), and no suffix extends past its run.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). A bucket is a group of suffixes that are still tied,
and a suffix's ``rank`` is the start index of its bucket in the suffix array. An iteration only splits buckets, so fully
compared runs keep their ranks and leave the loop, and only longer runs are processed further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ordering import SLICE_COL, with_range_slices
from riskloom.workspace import checkpoint, materialize_as_parquet

SEQUENCE_KEY = ("doc", "version")
POSITION_KEY = (*SEQUENCE_KEY, "position")

MIN_BLOCK = 256
MAX_BLOCKS = 100_000


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return one row per suffix: its position key, ``length``, zero-based ``rank`` and ``lcp`` with its predecessor.

    A suffix sorts before any longer suffix that it is a prefix of, and ties are broken by position key.
    """
    return _with_lcp(_rank_suffixes(symbols))


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Rank all suffixes. ``matched`` is a lower bound on the LCP with the predecessor, set when their bucket split."""
    position_window = Window.partitionBy(*SEQUENCE_KEY).orderBy("position")
    run_window = Window.partitionBy(*SEQUENCE_KEY, "stretch")
    suffixes = symbols.withColumn(
        "stretch", F.col("position") - F.row_number().over(position_window)
    ).select(
        *POSITION_KEY,
        "symbol",
        (F.max("position").over(run_window) + 1 - F.col("position")).alias("length"),
        F.count("*").over(run_window).alias("stretch_length"),
        F.lit(0).cast("long").alias("rank"),
        F.lit(0).alias("matched"),
    )
    active = _split_buckets(
        suffixes.withColumnRenamed("symbol", "next"), F.lit(0)
    ).withColumn("symbol", F.col("rank"))
    max_length = active.agg(F.max("length")).first()[0] or 0

    finished_dfs, prefix_length = [], 1
    while prefix_length < max_length:
        if prefix_length > 1:
            finished_dfs.append(active.filter(F.col("stretch_length") < prefix_length))
        next_rank = F.when(
            F.col("length") > prefix_length,
            F.lead("rank", prefix_length).over(position_window),
        ).otherwise(-1)
        rank_pairs = active.filter(F.col("stretch_length") >= prefix_length).withColumn(
            "next", next_rank
        )
        active = _split_buckets(rank_pairs, F.lit(prefix_length))
        prefix_length *= 2

    ranked = reduce(DataFrame.unionByName, finished_dfs, active).drop("stretch_length")
    return _split_buckets(
        ranked.withColumn("next", F.struct(*POSITION_KEY)), F.col("length")
    )


def _split_buckets(suffixes: DataFrame, matched: Column) -> DataFrame:
    """Sort each bucket by ``next``, increasing each suffix's rank by the number of smaller suffixes in its bucket.

    Rows are range-partitioned into even slices, so a skewed bucket spans many tasks. Only the last bucket of a slice
    can continue into the next slice, so one carry-over row per slice is enough.
    """
    bucket_window = Window.partitionBy(SLICE_COL, "rank").orderBy("next")
    sliced = with_range_slices(suffixes, ["rank", "next", *POSITION_KEY])
    sliced = checkpoint(
        sliced.withColumns(
            {
                "smaller": F.rank().over(bucket_window) - 1,
                "nth": F.row_number().over(bucket_window),
            }
        )
    )

    slice_ends = sliced.groupBy(SLICE_COL).agg(
        F.max(F.struct("rank", "nth", "smaller", "next")).alias("last")
    )
    slice_window = Window.orderBy(SLICE_COL)
    carry_over = (
        slice_ends.select(SLICE_COL, "last.*")
        .coalesce(1)
        .select(
            F.lead(SLICE_COL).over(slice_window).alias(SLICE_COL),
            "rank",
            F.col("next").alias("open_next"),
            F.sum("nth").over(slice_window.partitionBy("rank")).alias("earlier"),
            F.sum(F.col("nth") - F.col("smaller"))
            .over(slice_window.partitionBy("rank", "next"))
            .alias("earlier_ties"),
        )
    )
    n_ties = F.when(
        F.col("next") == F.col("open_next"), F.col("earlier_ties")
    ).otherwise(0)
    rank_offset = F.col("smaller") + F.coalesce(F.col("earlier") - n_ties, F.lit(0))
    return (
        sliced.join(
            F.broadcast(materialize_as_parquet(carry_over, "carries")),
            [SLICE_COL, "rank"],
            "left",
        )
        .withColumns(
            {
                "rank": F.col("rank") + rank_offset,
                "matched": F.when(rank_offset > 0, matched).otherwise(F.col("matched")),
            }
        )
        .select(*(name for name in suffixes.columns if name != "next"))
    )


def _with_lcp(suffixes: DataFrame) -> DataFrame:
    """Compute the exact ``lcp``, which is at least ``matched`` and less than twice ``matched``.

    If two adjacent suffixes are preceded by the same symbol, their LCP is that of the previous position minus one. Only
    the other pairs are compared, which takes O(n log n) comparisons in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    position_window = Window.partitionBy(*SEQUENCE_KEY).orderBy("position")
    prev_symbol = F.when(
        F.lag("length").over(position_window) > 1, F.lag("symbol").over(position_window)
    )
    suffixes = checkpoint(suffixes.withColumn("before", prev_symbol))
    is_unresolved = (F.col("matched") > 1) & (F.col("matched") < F.col("length"))

    predecessor_cols = [
        (F.col("rank") + 1).alias("rank"),
        F.struct(*POSITION_KEY, "length", "before").alias("other"),
    ]
    pairs = suffixes.filter(is_unresolved).join(
        suffixes.select(*predecessor_cols), "rank"
    )
    max_lcp = F.least(2 * F.col("matched") - 1, "length", "other.length")
    probes = (
        pairs.filter(
            ~F.coalesce(F.col("before") == F.col("other.before"), F.lit(False))
        )
        .select(
            *POSITION_KEY,
            "other",
            max_lcp.alias("reach"),
            F.explode(F.sequence(F.col("matched"), max_lcp)).alias("step"),
        )
        .withColumn("suffix", F.struct(*POSITION_KEY))
        .withColumn(
            "side",
            F.explode(F.array("suffix", F.col("other").dropFields("length", "before"))),
        )
        .select("suffix", "reach", "step", "side.*")
        .withColumn("position", F.col("position") + F.col("step"))
    )
    irreducible_lcps = (
        probes.join(
            suffixes.select(*POSITION_KEY, "symbol"), list(POSITION_KEY), "left"
        )
        .repartition("suffix")
        .groupBy("suffix", "reach", "step")
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .filter(F.col("differs") | (F.col("step") == F.col("reach")))
        .groupBy("suffix")
        .agg(F.min("step").alias("compared"))
        .select("suffix.*", "compared")
    )
    known_end = F.col("position") + F.when(is_unresolved, F.col("compared")).otherwise(
        F.col("matched")
    )
    lcp = F.last(known_end, ignorenulls=True).over(position_window) - F.col("position")
    return checkpoint(
        suffixes.join(irreducible_lcps, list(POSITION_KEY), "left").select(
            *POSITION_KEY, "length", "rank", lcp.alias("lcp")
        )
    )


def with_lcp_intervals(suffixes: DataFrame, max_depth: int) -> DataFrame:
    """Add the enclosing LCP intervals to each row of a suffix array.

    ``intervals[d - 1]`` is the lowest rank among the suffixes that share the row's first ``d`` symbols, for each ``d``
    up to ``max_depth`` and the suffix length. ``longest_repeat`` is the length of its longest prefix that also occurs
    elsewhere. Blocks of ranks are scanned in parallel and combined using a table of at most ``MAX_BLOCKS`` rows.
    """
    block_size = max(MIN_BLOCK, suffixes.count() // MAX_BLOCKS + 1)
    rows = suffixes.withColumn("block", F.expr(f"rank div {block_size}"))
    start_ranks = {
        f"open_{depth}": F.when(F.col("lcp") < depth, F.col("rank"))
        for depth in range(1, max_depth + 1)
    }

    first_lcp = F.max(F.when(F.col("rank") % block_size == 0, F.col("lcp"))).alias(
        "first_lcp"
    )
    block_stats = rows.groupBy("block").agg(
        first_lcp, *(F.max(rank).alias(name) for name, rank in start_ranks.items())
    )
    block_window = Window.orderBy("block")
    # Every partition holds rows of every block. Checkpoint first so the aggregation runs in parallel, not in one task.
    carry_over = (
        checkpoint(block_stats)
        .coalesce(1)
        .select(
            "block",
            F.lead("first_lcp").over(block_window).alias("next_lcp"),
            *(
                F.max(name)
                .over(block_window.rowsBetween(Window.unboundedPreceding, -1))
                .alias(name)
                for name in start_ranks
            ),
        )
    )
    rank_window = Window.partitionBy("block").orderBy("rank")
    interval_starts = F.array(
        *(
            F.coalesce(F.max(rank).over(rank_window), name)
            for name, rank in start_ranks.items()
        )
    )
    return rows.join(F.broadcast(carry_over), "block").select(
        *suffixes.columns,
        F.slice(interval_starts, 1, F.least("length", F.lit(max_depth))).alias(
            "intervals"
        ),
        F.greatest(
            "lcp", F.coalesce(F.lead("lcp").over(rank_window), "next_lcp")
        ).alias("longest_repeat"),
    )
