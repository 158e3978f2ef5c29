"""Aggregate child rows into one wide feature row per parent.

All statistics support partial aggregation, so each task reduces its rows before the shuffle and
a skewed parent key costs no more than any other. Categories are counted sparsely, by parent and
level, so their cost scales with the row count rather than the number of levels.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from riskloom.functions.columns import (
    FLOATING_TYPES,
    numeric_columns,
    as_double_sql,
    quoted,
    string_columns,
)
from riskloom.operators.feature_tables import (
    FeatureDefinitions,
    aggregate_features,
    pack_features,
    unpack_features,
    with_features,
)
from riskloom.operators.levels import Levels, find_levels, level_pairs
from riskloom.operators.reshape import melt_levels
from riskloom.operators.small_tables import create_local_dataframe

# Missing values are skipped. If all are missing, the sum is 0 and the other statistics are null. The mean is
# written as sum / count to reuse the sum's aggregation buffer, which shrinks each shuffled row by a fifth.
STATISTICS = {
    "mean": "try_divide(sum({0}), count({0}))",
    "sum": "coalesce(sum({0}), 0D)",
    "min": "min({0})",
    "max": "max({0})",
}

# A floating-point sum rounds at every step, so its last digits depend on row order, which can affect tree model splits.
# Split each value into a multiple of 2**-16 and a remainder instead. Both parts sum exactly while totals stay below
# 1e11 and a key has at most 2,000 values as small as 0.01; beyond that, rounding error is no worse than a plain sum's.
_HIGH_PART_SQL = f"(({{0}} + {3 << 35}D) - {3 << 35}D)"
_STABLE_SUM_SQL = f"(sum({_HIGH_PART_SQL}) + sum(nanvl({{0}} - {_HIGH_PART_SQL}, 0D)))"
_STABLE_STATISTICS = {
    name: sql.replace("sum({0})", _STABLE_SUM_SQL) for name, sql in STATISTICS.items()
}

# Sparse count columns: a level's index among all levels, its row count, and the per-key array of both.
POSITION = "_position"
COUNT = "_n"
COUNTS = "_counts"

# Placeholder that keeps the aggregation valid when a table has no numeric columns.
_ROW_COUNT = ("_n_rows", "count(*)")


def packed_rollup(
    df: DataFrame,
    key: str,
    prefix: str = "",
    *,
    exclude: Collection[str] = (),
    levels: Levels | None = None,
    statistics: Sequence[str] = tuple(STATISTICS),
    name_pattern: str = "{column}_{statistic}",
    steady: bool = False,
) -> DataFrame:
    """Return one packed row of numeric column statistics and level counts per non-null ``key``.

    Counts are named ``count_<column>_<level>``. Passing ``levels`` fixes the schema and skips the level
    discovery scan. ``steady`` uses stable summation so that sums and means are identical for any row order.
    """
    excluded_cols = {key, *exclude}
    numeric_cols = numeric_columns(df, excluded_cols)
    pairs = level_pairs(
        find_levels(df, string_columns(df, excluded_cols)) if levels is None else levels
    )
    features = with_prefix(
        prefix,
        _aggregate_expressions(
            numeric_cols,
            statistics,
            name_pattern,
            _plain_sum_columns(df, numeric_cols, steady),
        ),
    )
    count_names = [f"{prefix}count_{name}_{level}" for name, level in pairs]
    return _pack_aggregates(
        _clean_input_rows(df, [key], numeric_cols),
        features,
        df,
        key,
        pairs,
        count_names,
    )


def packed_two_level_rollup(
    df: DataFrame,
    key: str,
    child_key: str,
    prefix: str = "",
    *,
    levels: Levels | None = None,
    steady: bool = False,
) -> DataFrame:
    """Aggregate by (``key``, ``child_key``), then aggregate the results, unweighted, into one packed row per ``key``.

    Each numeric column yields sixteen features, ``<column>_<child statistic>_<key statistic>``, and each level
    yields a row count named ``count_count_<column>_<level>``. See ``packed_rollup`` for ``steady``.
    """
    numeric_cols = numeric_columns(df, {key, child_key})
    pairs = level_pairs(
        find_levels(df, string_columns(df, {key, child_key}))
        if levels is None
        else levels
    )
    plain_sum_cols = _plain_sum_columns(df, numeric_cols, steady)
    child_stats_df = aggregate_lower_level(
        df,
        [key, child_key],
        numeric_cols,
        [_ROW_COUNT, *_aggregate_expressions(numeric_cols, plain=plain_sum_cols)],
    )
    features = with_prefix(
        prefix, second_level_aggregations(numeric_cols, steady, plain_sum_cols)
    )
    count_names = [prefix + count_feature_name(*pair) for pair in pairs]
    return _pack_aggregates(
        child_stats_df,
        features,
        _clean_input_rows(df, [child_key], []),
        key,
        pairs,
        count_names,
    )


def rollup(df: DataFrame, key: str, prefix: str = "", **options) -> DataFrame:
    """Run ``packed_rollup`` and unpack the result into one column per feature."""
    return unpack_features(packed_rollup(df, key, prefix, **options))


def two_level_rollup(
    df: DataFrame, key: str, child_key: str, prefix: str = "", **options
) -> DataFrame:
    """Run ``packed_two_level_rollup`` and unpack the result into one column per feature."""
    return unpack_features(
        packed_two_level_rollup(df, key, child_key, prefix, **options)
    )


def aggregate_statistic(
    df: DataFrame, key: str, statistic: str, value_col: str
) -> DataFrame:
    """Compute ``<statistic>_<value_col>`` per non-null ``key``. Min and max preserve integer types."""
    preserve_type = (
        statistic in ("min", "max") and dict(df.dtypes)[value_col] not in FLOATING_TYPES
    )
    cleaned_df = _clean_input_rows(df, [key], [] if preserve_type else [value_col])
    return aggregate_features(
        cleaned_df,
        key,
        _aggregate_expressions([value_col], [statistic], "{statistic}_{column}"),
    )


def aggregate_lower_level(
    df: DataFrame,
    keys: Sequence[str],
    numeric_cols: Sequence[str],
    aggregates: FeatureDefinitions,
) -> DataFrame:
    """Compute the given aggregates of ``numeric_cols``, grouped by non-null ``keys``."""
    agg_exprs = [F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates]
    return (
        _clean_input_rows(df, keys, numeric_cols)
        .groupBy(*map(quoted, keys))
        .agg(*agg_exprs)
    )


def second_level_aggregations(
    numeric_cols: Sequence[str], steady: bool = False, integer_cols: Sequence[str] = ()
) -> FeatureDefinitions:
    """Build the second-level aggregates of a two-level rollup: every statistic of each ``<column>_<statistic>``."""
    feature_names = [name for name, _ in _aggregate_expressions(numeric_cols)]
    integer_features = [
        name for name, _ in _aggregate_expressions(integer_cols, ("sum", "min", "max"))
    ]
    return _aggregate_expressions(
        feature_names, plain=integer_features if steady else feature_names
    )


def count_levels_by_key(
    categorical_df: DataFrame, key: str, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the position and count of each (column, level) in ``pairs`` observed for each non-null ``key``."""
    if not pairs:
        return categorical_df.select(
            quoted(key), F.lit(0).alias(POSITION), F.lit(0.0).alias(COUNT)
        ).filter(F.lit(False))
    indexed_pairs = [(position, *pair) for position, pair in enumerate(pairs)]
    positions_df = create_local_dataframe(
        categorical_df.sparkSession,
        indexed_pairs,
        f"{POSITION} int, column_name string, level string",
    )
    return (
        melt_levels(
            _clean_input_rows(categorical_df, [key], []), list(dict(pairs)), [key]
        )
        .join(F.broadcast(positions_df), ["column_name", "level"])
        .groupBy(quoted(key), POSITION)
        .agg(F.count("*").cast("double").alias(COUNT))
    )


def with_sparse_counts(wide_df: DataFrame, counts_df: DataFrame, key: str) -> DataFrame:
    """Join ``count_levels_by_key`` output as an array to a table with one row per ``key``. Unmatched keys get null."""
    count_arrays_df = counts_df.groupBy(quoted(key)).agg(
        F.sort_array(F.collect_list(F.struct(POSITION, COUNT))).alias(COUNTS)
    )
    return wide_df.join(count_arrays_df.hint("merge"), key, "left")


def pack_with_counts(
    wide_df: DataFrame, keep: Sequence[str], count_names: Sequence[str]
) -> DataFrame:
    """Apply ``pack_features`` to ``with_sparse_counts`` output, appending zero-filled counts as the last features."""
    dense_counts = F.coalesce(
        _densify_counts(F.col(COUNTS), len(count_names)),
        F.array_repeat(F.lit(0.0), len(count_names)),
    )
    return pack_features(
        with_features(wide_df, dense_counts, count_names).drop(COUNTS), keep
    )


def count_feature_name(column_name: str, level: str) -> str:
    """Return the feature name for a level's row count in a two-level rollup."""
    return f"count_count_{column_name}_{level}"


def with_prefix(prefix: str, features: FeatureDefinitions) -> FeatureDefinitions:
    """Prepend ``prefix`` to each feature name."""
    return [(prefix + name, sql) for name, sql in features]


def _pack_aggregates(
    numeric_df: DataFrame,
    statistics: FeatureDefinitions,
    categorical_df: DataFrame,
    key: str,
    pairs: Sequence[tuple[str, str]],
    count_names: Sequence[str],
) -> DataFrame:
    """Pack each key's ``statistics`` from ``numeric_df``, followed by its level counts from ``categorical_df``."""
    wide_df = aggregate_features(numeric_df, key, [_ROW_COUNT, *statistics]).drop(
        _ROW_COUNT[0]
    )
    if not pairs:
        return pack_features(wide_df, [key])
    return pack_with_counts(
        with_sparse_counts(
            wide_df, count_levels_by_key(categorical_df, key, pairs), key
        ),
        [key],
        count_names,
    )


def _densify_counts(counts: Column, length: int) -> Column:
    """Convert sparse counts, sorted by position, to a dense array of ``length`` values."""

    def pad_with_zeros(entry: Column, index: Column) -> Column:
        n_zeros = (
            entry[POSITION]
            - F.coalesce(F.get(counts, index - 1)[POSITION], F.lit(-1))
            - 1
        )
        return F.concat(F.array_repeat(F.lit(0.0), n_zeros), F.array(entry[COUNT]))

    n_trailing = length - 1 - F.element_at(counts, -1)[POSITION]
    return F.concat(
        F.flatten(F.transform(counts, pad_with_zeros)),
        F.array_repeat(F.lit(0.0), n_trailing),
    )


def _clean_input_rows(
    df: DataFrame, keys: Sequence[str], numeric_cols: Collection[str]
) -> DataFrame:
    valid_df = df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    return valid_df.selectExpr(
        *(
            (
                f"{as_double_sql(name)} AS {quoted(name)}"
                if name in numeric_cols
                else quoted(name)
            )
            for name in df.columns
        )
    )


def _plain_sum_columns(
    df: DataFrame, numeric_cols: Sequence[str], steady: bool
) -> list[str]:
    """Return the columns that do not need stable summation. Integer sums are exact in any order."""
    return [
        name
        for name in numeric_cols
        if not steady or isinstance(df.schema[name].dataType, IntegralType)
    ]


def _aggregate_expressions(
    columns: Sequence[str],
    statistics: Sequence[str] = tuple(STATISTICS),
    name_pattern: str = "{column}_{statistic}",
    plain: Collection[str] | None = None,
) -> list[tuple[str, str]]:
    return [
        (
            name_pattern.format(column=name, statistic=statistic),
            (STATISTICS if plain is None or name in plain else _STABLE_STATISTICS)[
                statistic
            ].format(quoted(name)),
        )
        for name in columns
        for statistic in statistics
    ]
