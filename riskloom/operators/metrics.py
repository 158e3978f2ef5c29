"""Evaluation metrics for scores against a binary label, computed for any number of groups in one pass.

A higher score means that label 1 is more likely. Rows with a missing score or label are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.bins import thresholds_below
from riskloom.functions.columns import column, number
from riskloom.functions.statistics import cross_entropy
from riskloom.operators.ordering import SLICE_COL, with_range_slices, with_positions
from riskloom.operators.reshape import melt_numeric
from riskloom.operators.small_tables import broadcast_if_small, fill_missing_groups

THRESHOLDS = 200

# Target workload (rows times variants) for each pair-counting task.
_CELLS_PER_SLICE = 4_000_000
_BASELINE_VARIANT = -1


def exact_auc(
    df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``n_positive`` and the exact ROC ``auc`` per group. AUC is null if a class is absent.

    Concordant pairs are counted within range partitions of the distinct scores and then across
    partitions, so no task has to process an entire group.
    """
    score_counts_df = _tied_pairs(
        _scored(df, score_col, label_col, group_cols), group_cols
    )
    running_window = (
        Window.partitionBy(*group_cols, SLICE_COL)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = F.sum("negatives").over(running_window) - F.col("negatives")
    slice_counts_df = (
        with_range_slices(score_counts_df, [*group_cols, "score"])
        .withColumn(
            "pairs",
            F.col("pairs") + F.col("positives").cast("double") * negatives_below,
        )
        .groupBy(*group_cols, SLICE_COL)
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("positives", "negatives", "pairs")
            )
        )
    )
    return _auc_from_runs(slice_counts_df, group_cols, SLICE_COL)


def exact_auc_by_variant(
    df: DataFrame,
    changes_df: DataFrame,
    score_col: str,
    label_col: str,
    variants: Sequence[int],
) -> DataFrame:
    """Compute ``exact_auc`` for each ``variant`` of the scores in ``df`` without duplicating rows per variant.

    ``changes_df`` holds the zero-based ``variant``, the label and the ``before`` and ``after`` scores of each
    rescored row. A change is a count delta of -1 at the old score and +1 at the new score. Each range partition
    of the scores applies these deltas to the baseline counts shared by all variants.
    """
    deltas_sql = "inline(array(struct(before AS score, -1 AS n), struct(after AS score, 1 AS n)))"
    baseline_df = df.select(
        F.lit(_BASELINE_VARIANT).alias("variant"),
        label_col,
        column(score_col).alias("score"),
        F.lit(1).alias("n"),
    )
    combined_df = baseline_df.unionByName(
        changes_df.select("variant", label_col, F.expr(deltas_sql))
    )
    counts_df = (
        _scored(combined_df, "score", label_col, ["variant", "n"])
        .groupBy("variant", "score")
        .agg(
            F.expr("sum(IF(label = 1, n, 0)) AS positives"),
            F.expr("sum(IF(label = 0, n, 0)) AS negatives"),
        )
    )

    def count_slice_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if variants and (batches := list(batches)):
            runs = _variant_runs(pa.Table.from_batches(batches), variants)
            yield pa.RecordBatch.from_pylist(
                [{SLICE_COL: TaskContext.get().partitionId(), **run} for run in runs]
            )

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = counts_df.repartitionByRange(
        max(df.count() * len(variants) // _CELLS_PER_SLICE, parallelism), "score"
    )
    schema = (
        f"{SLICE_COL} long, variant long, positives long, negatives long, pairs double"
    )
    return _auc_from_runs(
        partitioned_df.sortWithinPartitions("variant", "score").mapInArrow(
            count_slice_pairs, schema
        ),
        ["variant"],
        SLICE_COL,
    )


def binned_auc(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str] = (),
    n_thresholds: int = THRESHOLDS,
) -> DataFrame:
    """Approximate ROC AUC using evenly spaced probability thresholds.

    The result equals the exact AUC of the binned scores, so only per-bin counts are shuffled.
    """
    binned_df = _scored(df, score_col, label_col, group_cols).withColumn(
        "score", thresholds_below(F.col("score"), n_thresholds)
    )
    return _auc_from_runs(_tied_pairs(binned_df, group_cols), group_cols, "score")


def mean_log_loss(
    df: DataFrame, probability_col: str, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and the mean cross-entropy ``log_loss`` per group."""
    loss = F.avg(cross_entropy(F.col("score"), F.col("label"))).alias("log_loss")
    return (
        _scored(df, probability_col, label_col, group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), loss)
    )


def prediction_errors(
    df: DataFrame, prediction_col: str, target_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, mean squared error ``mse`` and mean absolute error ``mae`` per group."""
    error = number(prediction_col) - number(target_col)
    return df.groupBy(*group_cols).agg(
        F.count(error).alias("n"),
        F.avg(error * error).alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def errors_vs_mean_baseline(
    df: DataFrame, target_col: str, predictor_cols: Sequence[str]
) -> DataFrame:
    """Compute errors for each predictor column and for a baseline that always predicts the target's ``mean``."""
    names = ["mean", *predictor_cols]
    with_mean_df = df.withColumn("mean", df.agg(F.avg(number(target_col))).scalar())
    errors_df = prediction_errors(
        melt_numeric(with_mean_df, names, [target_col], "predictor"),
        "value",
        target_col,
        ["predictor"],
    )
    return fill_missing_groups(errors_df, "predictor", names, ["n"])


def reliability_bins(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str] = (),
    n_bins: int = 10,
) -> DataFrame:
    """Compute mean score and label rate per quantile bin. Tied scores share a bin; empty bins are omitted.

    An interpolated bin edge is at or below a score if and only if its position is at or before the last
    row with that score, so bins can be derived from positions alone using integer arithmetic.
    """
    grouped = _scored(df, score_col, label_col, group_cols).groupBy(
        *group_cols, "score"
    )
    ranked_df = with_positions(
        grouped.agg(F.count("*").alias("n"), F.sum("label").alias("positives")),
        group_cols,
        "score",
    )
    bin_index = F.expr(
        f"IF(n_total = 1, {n_bins}, ({n_bins} * (n_before + n - 1)) div (n_total - 1))"
    )
    return ranked_df.groupBy(
        *group_cols, F.least(bin_index, F.lit(n_bins - 1)).cast("int").alias("bin")
    ).agg(
        F.sum("n").alias("n"),
        F.expr("sum(score * n) / sum(n) AS mean_score"),
        F.expr("sum(positives) / sum(n) AS label_rate"),
    )


def max_score_rows(df: DataFrame, score_col: str, group_col: str) -> DataFrame:
    """Return each group's top-scoring rows with ``max_score``, ``n_at_max`` and their ``share`` of its scored rows."""
    scored_df = df.withColumn("max_score", number(score_col)).drop(score_col)
    max_scores_df = scored_df.groupBy(group_col).agg(
        F.max("max_score").alias("max_score"), F.count("max_score").alias("_scored")
    )
    top_rows_df = scored_df.join(
        broadcast_if_small(max_scores_df), [group_col, "max_score"]
    )
    top_counts_df = broadcast_if_small(
        top_rows_df.groupBy(group_col).agg(F.count("*").alias("n_at_max"))
    )
    return (
        top_rows_df.join(top_counts_df, group_col)
        .withColumn("share", F.expr("n_at_max / _scored"))
        .drop("_scored")
    )


def is_extreme(value_col: str, use_max: bool = True) -> Column:
    """Flag report rows with the maximum value, or the minimum if ``use_max`` is false. Nulls yield false."""
    extreme = (F.max if use_max else F.min)(value_col).over(Window.partitionBy())
    return F.coalesce(F.col(value_col) == extreme, F.lit(False))


def _scored(
    df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    selected_df = df.select(
        *group_cols, number(score_col).alias("score"), column(label_col).alias("label")
    )
    return selected_df.filter("score IS NOT NULL AND label IS NOT NULL")


def _tied_pairs(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count positives, negatives and tied positive-negative pairs (weighted 0.5) per distinct score."""
    counts_df = scored_df.groupBy(*group_cols, "score").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    return counts_df.withColumn("pairs", F.expr("positives / 2 * negatives"))


def _variant_runs(counts: pa.Table, variants: Sequence[int]) -> Iterator[dict]:
    """Yield each variant's positive, negative and concordant pair counts for one partition.

    ``counts`` must be sorted by variant and score.
    """
    variant_ids, scores, positives, negatives = (
        values.to_numpy() for values in counts.columns
    )

    def count_pairs(positive_rows: slice, negative_rows: slice) -> float:
        cumulative_negatives = np.concatenate(
            [[0.0], np.cumsum(negatives[negative_rows])]
        )
        rank_bounds = [
            cumulative_negatives[
                np.searchsorted(scores[negative_rows], scores[positive_rows], side)
            ]
            for side in ("left", "right")
        ]
        return positives[positive_rows] @ sum(rank_bounds) / 2

    baseline, *deltas = (
        slice(*np.searchsorted(variant_ids, [variant, variant + 1]))
        for variant in (_BASELINE_VARIANT, *variants)
    )
    baseline_pairs = count_pairs(baseline, baseline)
    for variant, delta in zip(variants, deltas):
        yield {
            "variant": variant,
            "positives": positives[baseline].sum() + positives[delta].sum(),
            "negatives": negatives[baseline].sum() + negatives[delta].sum(),
            "pairs": baseline_pairs
            + count_pairs(baseline, delta)
            + count_pairs(delta, baseline)
            + count_pairs(delta, delta),
        }


def _auc_from_runs(
    runs_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Compute AUC by merging the partial counts of consecutive score ranges (runs).

    The positives in a run also outrank all negatives in earlier runs. Each group has one run per
    partition or threshold, regardless of its row count.
    """
    totals_sql = f"""aggregate(
        sort_array(collect_list(struct({order_col}, positives, negatives, pairs))),
        struct(0L AS positives, 0L AS negatives, 0D AS pairs),
        (below, run) -> struct(
            below.positives + run.positives AS positives,
            below.negatives + run.negatives AS negatives,
            below.pairs + run.pairs + double(run.positives) * below.negatives AS pairs
        )
    ) AS total"""
    return (
        runs_df.groupBy(*group_cols)
        .agg(F.expr(totals_sql))
        .select(
            *group_cols,
            F.expr("total.positives + total.negatives AS n"),
            F.expr("total.positives AS n_positive"),
            F.expr(
                "try_divide(total.pairs, double(total.positives) * total.negatives) AS auc"
            ),
        )
    )
