"""Compute global row positions without a single-partition sort.

Rows are range-partitioned into consecutive slices. Each slice is counted independently, and the small
table of slice sizes gives each slice's offset. The slices are checkpointed first, because range
boundaries are sampled and must not change between those two steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.columns import number
from riskloom.operators.small_tables import MAX_BROADCAST_ROWS
from riskloom.workspace import checkpoint

SLICE_COL = "_slice"


def with_range_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` into slices of similar size, adding the partition ID as ``_slice``."""
    return df.repartitionByRange(*order_cols).withColumn(
        SLICE_COL, F.spark_partition_id()
    )


def with_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1, ordered by ``order_cols``, which should uniquely identify each row."""
    sorted_df = with_range_slices(df, order_cols).sortWithinPartitions(*order_cols)
    partitioned_df = checkpoint(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    sizes_df = partitioned_df.groupBy(SLICE_COL).agg(
        F.count("*").alias("size"), F.min(output_col).alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy(SLICE_COL)) - F.col("size")
    offsets_df = _broadcast_if_small(
        sizes_df.select(SLICE_COL, (rows_before + 1 - F.col("first")).alias("_shift"))
    )
    return (
        partitioned_df.join(offsets_df, SLICE_COL)
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop(SLICE_COL, "_shift")
    )


def with_positions(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    predicate: Column | None = None,
) -> DataFrame:
    """Add each value's position in the sort order of its group.

    ``counts_df`` has one row per group and ``order_col`` value, with its row count in ``n``. The result
    adds ``n_before``, the number of rows with a smaller value, and ``n_total``, the group's row count.

    ``predicate`` filters on those three columns to select position ranges. It is applied to whole
    slices first, so that pruned slices are never sorted.
    """
    predicate = F.lit(True) if predicate is None else predicate
    partitioned_df = checkpoint(
        with_range_slices(counts_df, [*group_cols, order_col]).withColumn(
            "_group", F.struct(F.lit(0), *group_cols)
        )
    )
    group_window = Window.partitionBy("_group")
    offsets_df = (
        partitioned_df.groupBy("_group", SLICE_COL)
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "n_before": _exclusive_prefix_sum(group_window.orderBy(SLICE_COL)),
                "n_total": F.sum("n").over(group_window),
            }
        )
        .filter(predicate)
        .drop("n")
    )
    offset_in_slice = _exclusive_prefix_sum(
        Window.partitionBy("_group", SLICE_COL).orderBy(order_col)
    )
    return (
        partitioned_df.join(_broadcast_if_small(offsets_df), ["_group", SLICE_COL])
        .withColumn("n_before", F.col("n_before") + offset_in_slice)
        .filter(predicate)
        .drop("_group", SLICE_COL)
    )


def head_and_tail(
    df: DataFrame, key: str, order_col: str, n_head: int, n_tail: int
) -> DataFrame:
    """Return the first ``n_head`` and last ``n_tail`` rows with their positions.

    Rows are ranked by ``order_col`` descending, with missing values last and ties broken by ``key``.
    Each end is a top-k selection, which avoids a full sort.
    """
    values_df = df.select(key, number(order_col).alias(order_col))
    n_rows = df.count()

    def select_top_k(sort_exprs: list[Column], k: int) -> DataFrame:
        return (
            values_df.orderBy(*sort_exprs)
            .limit(k)
            .withColumn("position", F.row_number().over(Window.orderBy(*sort_exprs)))
        )

    position = F.col("position").cast("long")
    head_df = select_top_k([F.desc_nulls_last(order_col), F.asc(key)], n_head)
    tail_df = select_top_k(
        [F.asc_nulls_first(order_col), F.desc(key)], n_tail
    ).withColumn("position", n_rows + 1 - position)
    return head_df.unionByName(tail_df.filter(position > n_head)).select(
        key,
        position,
        order_col,
        (position <= n_head).alias("in_head"),
        (position > n_rows - n_tail).alias("in_tail"),
    )


def _broadcast_if_small(summary_df: DataFrame) -> DataFrame:
    """Checkpoint a slice summary to avoid recomputation, and add a broadcast hint if it is small."""
    summary_df = checkpoint(summary_df)
    return (
        F.broadcast(summary_df)
        if summary_df.count() <= MAX_BROADCAST_ROWS
        else summary_df
    )


def _exclusive_prefix_sum(window: WindowSpec) -> Column:
    return F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("n")
