"""Pearson correlations with pairwise deletion: a null excludes a row only from pairs that involve its column."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import as_double_sql, string_array
from riskloom.functions.statistics import bounded_correlation, pearson
from riskloom.operators.feature_tables import (
    FEATURES_COL,
    explode_features,
    feature_names,
    map_positions_to_names,
)
from riskloom.operators.reshape import melt_levels, union_by_name
from riskloom.operators.small_tables import create_local_dataframe, fill_missing_groups

# A centered sum of squares below this fraction of the raw sum of squares indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-5


def correlate_features(packed: DataFrame, target_col: str) -> DataFrame:
    """Return each feature's correlation ``r`` with ``target_col`` and the number of complete pairs ``n``."""
    exploded_df = explode_features(
        packed.selectExpr(f"{as_double_sql(target_col)} AS other", FEATURES_COL)
    )
    summary_df = (
        exploded_df.filter("value IS NOT NULL AND other IS NOT NULL")
        .groupBy("position")
        .agg(
            F.count("*").alias("n"), pearson(F.col("value"), F.col("other")).alias("r")
        )
    )
    names = feature_names(packed)
    return fill_missing_groups(
        map_positions_to_names(summary_df, names), "feature", names, ["n"]
    )


def rank_by_abs_correlation(correlations_df: DataFrame) -> DataFrame:
    """Add a ``rank`` by absolute correlation, breaking ties by feature name. Rounding removes floating-point noise."""
    rank_window = Window.orderBy(F.round(F.abs("r"), 9).desc_nulls_last(), "feature")
    return correlations_df.withColumn("rank", F.row_number().over(rank_window))


def correlate_levels(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Return each level's row count, label rate and correlation with a binary label. Null counts as a level.

    The correlation (phi coefficient) is computed from four counts, so no one-hot encoding is needed.
    """
    labelled_df = df.filter(F.col(label_col).isNotNull())
    n_rows, n_positive = map(
        float, labelled_df.agg(F.count("*"), F.count_if(F.col(label_col) == 1)).first()
    )
    null_levels_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    counts_df = (
        union_by_name(
            [melt_levels(labelled_df, columns, keep=[label_col]), null_levels_df]
        )
        .groupBy("column_name", "level")
        .agg(
            F.count(label_col).alias("n"),
            F.count_if(F.col(label_col) == 1).alias("positives"),
        )
    )
    n, positives = F.col("n"), F.col("positives")
    denominator = F.sqrt(n * (n_rows - n) * n_positive * (n_rows - n_positive))
    r = bounded_correlation(
        F.try_divide(positives * n_rows - n * n_positive, denominator)
    )
    return counts_df.select(
        "column_name",
        "level",
        "n",
        F.try_divide(positives, n).alias("label_rate"),
        r.alias("r"),
    )


def correlate_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix, with ``n`` and ``r`` for every ordered pair of columns.

    SQL aggregates would need thousands of expressions. Instead, each partition is reduced to moment matrices
    with a few matrix products, and Spark merges the partial results per pair.
    """
    numeric_df = df.selectExpr(
        *(
            f"{as_double_sql(name)} AS c{position}"
            for position, name in enumerate(columns)
        )
    )
    moments_df = numeric_df.mapInArrow(
        _partition_moments,
        "a int, b int, n long, mean_a double, mean_b double, aa double, bb double, ab double",
    )
    window = Window.partitionBy("a", "b")
    # Subtract the minimum mean first so that a constant column's deviations stay exactly 0.
    for name in ("mean_a", "mean_b"):
        moments_df = moments_df.withColumn(name, F.col(name) - F.min(name).over(window))
        moments_df = moments_df.withColumn(
            name,
            F.col(name)
            - F.sum(F.col(name) * F.col("n")).over(window) / F.sum("n").over(window),
        )
    r = F.expr(
        "try_divide(sum(ab + n * mean_a * mean_b),"
        " sqrt(sum(aa + n * mean_a * mean_a)) * sqrt(sum(bb + n * mean_b * mean_b)))"
    )
    correlations_df = moments_df.groupBy("a", "b").agg(
        F.sum("n").alias("n"), bounded_correlation(r).alias("r")
    )

    names = string_array(columns)
    n_cols = len(columns)
    row_idx = F.expr(f"int(id div {n_cols})")
    col_idx = F.expr(f"int(id % {n_cols})")
    pairs_df = df.sparkSession.range(n_cols * n_cols).select(
        names[row_idx].alias("column_a"),
        names[col_idx].alias("column_b"),
        F.least(row_idx, col_idx).alias("a"),
        F.greatest(row_idx, col_idx).alias("b"),
    )
    return (
        pairs_df.join(correlations_df, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, subset=["n"])
    )


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry [a, b] describes column a over the rows where both a and b are non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matrices = (
        np.asarray(batch.to_tensor(null_to_nan=True))
        for batch in batches
        if batch.num_rows
    )
    moments = map(_batch_moments, matrices)
    if (first := next(moments, None)) is None:
        return
    n, mean, squares, products = reduce(_merge_moments, moments, first)
    a, b = (indices.astype(np.int32) for indices in np.nonzero(np.triu(n)))
    columns = [
        a,
        b,
        n[a, b].astype(np.int64),
        mean[a, b],
        mean[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    ]
    yield pa.record_batch(
        columns, names=["a", "b", "n", "mean_a", "mean_b", "aa", "bb", "ab"]
    )


def _batch_moments(values: np.ndarray) -> _Moments:
    is_present = ~np.isnan(values)
    mask = is_present.astype(np.float64)
    shift = np.nan_to_num(values[is_present.argmax(axis=0), np.arange(values.shape[1])])
    shifted = np.where(is_present, values - shift, 0.0)

    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted * shifted).T @ mask
    shifted_mean = sums / np.maximum(n, 1)
    mean = shift[:, None] + shifted_mean
    squares = raw_squares - sums * shifted_mean
    products = shifted.T @ shifted - sums * shifted_mean.T

    # A near-constant column causes catastrophic cancellation, so recompute those pairs with a two-pass algorithm.
    for a, b in zip(*np.nonzero(squares < _CANCELLATION_TOLERANCE * raw_squares)):
        pair_values = values[np.ix_(is_present[:, a] & is_present[:, b], [a, b])]
        deviations = pair_values - pair_values[0]
        mean_offset = deviations.mean(axis=0)
        deviations -= mean_offset
        mean[a, b] = pair_values[0, 0] + mean_offset[0]
        squares[a, b] = deviations[:, 0] @ deviations[:, 0]
        products[a, b] = products[b, a] = deviations[:, 0] @ deviations[:, 1]
    return _Moments(n, mean, squares, products)


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    return _Moments(
        n,
        np.where(left.n > 0, left.mean + delta * right_weight, right.mean),
        left.squares + right.squares + left.n * right_weight * delta * delta,
        left.products + right.products + left.n * right_weight * delta * delta.T,
    )
