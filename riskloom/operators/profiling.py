"""Data profiling: missing values, distinct counts and level frequencies. Each profile scans the table once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.bins import floor_divide
from riskloom.functions.columns import column, nan_to_null, quoted, string_array
from riskloom.operators.feature_tables import map_positions_to_names
from riskloom.operators.reshape import melt_levels
from riskloom.operators.small_tables import create_local_dataframe, fill_missing_groups

# 2**15 registers give a standard error of about 0.6% in 32 KB per column.
SKETCH_BITS = 15


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Return one summary row per group and column, computed in a single aggregation.

    Each aggregate is a SQL template with ``{}`` as the column placeholder. NaN is converted to null first.
    """

    def build_summary_sql(name: str) -> str:
        fields = (
            f"{sql.replace('{}', quoted(name))} AS {alias}"
            for alias, sql in aggregates.items()
        )
        return f"struct({', '.join(fields)})"

    summaries = F.expr(
        f"array({', '.join(map(build_summary_sql, columns))}) AS summaries"
    )
    wide_df = nan_to_null(df).groupBy(*group_cols).agg(summaries)
    long_df = wide_df.select(
        *group_cols, F.posexplode("summaries").alias("position", "summary")
    )
    return map_positions_to_names(
        long_df.select(*group_cols, "position", "summary.*"), columns, "column_name"
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return each column's count and share of missing values, along with the table's shape."""
    counts_df = summarize_columns(
        df, df.columns, n_rows="count(*)", n_missing="count(*) - count({})"
    )
    return counts_df.select(
        "column_name",
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
        "n_missing",
        F.try_divide("n_missing", "n_rows").alias("missing_share"),
    )


def missing_by_block(df: DataFrame, key: str, block_size: int) -> DataFrame:
    """Compute each non-key column's share of missing values per block of consecutive keys."""
    blocks_df = df.withColumn("id_block", floor_divide(column(key), block_size))
    columns = [name for name in df.columns if name != key]
    return summarize_columns(
        blocks_df,
        columns,
        ["id_block"],
        n_rows="count(*)",
        missing_share="(count(*) - count({})) / count(*)",
    )


def missing_cooccurrence(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column with missing values, count how often each other column is missing in the same rows.

    Rows are first grouped by null pattern, so column pairs are counted per pattern rather than per row.
    """
    null_mask = F.expr(
        f"array({', '.join(f'{quoted(name)} IS NULL' for name in columns)}) AS gaps"
    )
    patterns_df = nan_to_null(df).groupBy(null_mask).agg(F.count("*").alias("n"))
    counts_df = (
        patterns_df.select("*", F.posexplode("gaps").alias("a", "missing_a"))
        .filter("missing_a")
        .select("n", "a", F.posexplode("gaps").alias("b", "missing_b"))
        .filter("a <> b")
        .groupBy("a", "b")
        .agg(
            F.expr("sum(n) AS n_missing_a"),
            F.expr("sum(IF(missing_b, n, 0)) AS n_missing_both"),
        )
    )
    names = string_array(columns)
    return counts_df.select(
        names[F.col("a")].alias("column_a"),
        names[F.col("b")].alias("column_b"),
        "n_missing_a",
        "n_missing_both",
        F.expr("n_missing_both / n_missing_a AS share"),
    )


def exact_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact row, missing value and distinct value counts for each column.

    Values are unpivoted into rows with one field per data type. This preserves their types and keeps
    shuffled rows narrow, whereas a ``count(DISTINCT)`` per column would shuffle a field for every column.
    """
    dtypes = dict(df.dtypes)
    fields_by_type = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(sorted({dtypes[name] for name in columns}))
    }

    def build_struct_sql(position: int, name: str) -> str:
        values = (
            f"{quoted(name) if dtype == dtypes[name] else 'NULL'} AS {field}"
            for dtype, field in fields_by_type.items()
        )
        return f"struct({position} AS position, {', '.join(values)})"

    structs_sql = ", ".join(
        build_struct_sql(position, name) for position, name in enumerate(columns)
    )
    is_missing = " AND ".join(f"{field} IS NULL" for field in fields_by_type.values())
    counts_df = (
        nan_to_null(df)
        .selectExpr(f"inline(array({structs_sql}))")
        .groupBy("position", *fields_by_type.values())
        .agg(F.count("*").alias("n"))
        .groupBy("position")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr(f"sum(IF({is_missing}, n, 0)) AS n_null"),
            F.expr(f"count_if(NOT ({is_missing})) AS n_distinct"),
        )
    )
    named_counts_df = map_positions_to_names(counts_df, columns, "column_name")
    return fill_missing_groups(
        named_counts_df, "column_name", columns, ["n_rows", "n_null", "n_distinct"]
    )


def approximate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's non-missing count and a HyperLogLog estimate of its distinct count."""
    # Hash first so that the sketch supports every data type and counts the empty string as a value.
    hash_exprs = [
        f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}"
        for name in map(quoted, df.columns)
    ]
    estimate_sql = (
        f"least(hll_sketch_estimate(hll_sketch_agg({{}}, {SKETCH_BITS})), count({{}}))"
    )
    hashed_df = nan_to_null(df).selectExpr(*hash_exprs)
    return summarize_columns(
        hashed_df, df.columns, n_values="count({})", estimate=estimate_sql
    )


def level_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and share of rows for each level of ``columns``, treating null as a level."""
    counts_df = (
        melt_levels(df, columns)
        .groupBy("column_name", "level")
        .agg(F.count("*").alias("n"))
    )
    return counts_df.withColumn("share", F.col("n") / df.agg(F.count("*")).scalar())


def conditional_level_frequencies(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each (given, column) pair, compute the column's level frequencies within each level of the given column."""
    structs = [
        F.struct(
            F.lit(given_col).alias("given_column"),
            column(given_col).cast("string").alias("given_level"),
            F.lit(name).alias("column_name"),
            column(name).cast("string").alias("level"),
        )
        for given_col, name in column_pairs
    ]
    # Use a struct as a null-safe join key: unlike plain columns, null struct fields compare equal.
    join_key = F.struct("given_column", "given_level", "column_name").alias("condition")
    combinations_df = df.select(F.inline(F.array(*structs)))
    counts_df = (
        combinations_df.groupBy(*combinations_df.columns)
        .agg(F.count("*").alias("n"))
        .select(join_key, "level", "n")
    )
    totals_df = counts_df.groupBy("condition").agg(F.sum("n").alias("total"))
    return counts_df.join(totals_df, "condition").selectExpr(
        "condition.*", "level", "n", "n / total AS share"
    )


def group_size_counts(df: DataFrame, key: str, **conditions: Column) -> DataFrame:
    """For each named condition, count keys by their number of matching rows, omitting keys with no matches."""
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    key_counts_df = df.filter(column(key).isNotNull()).groupBy(key).agg(*count_exprs)
    long_df = key_counts_df.unpivot([], list(conditions), "measure", "size").filter(
        "size > 0"
    )
    return long_df.groupBy("measure", "size").agg(F.count("*").alias("n_keys"))


def compare_schemas(
    left_df: DataFrame, right_df: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """List every column of either DataFrame with its presence and data type on each side."""
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)

    def get_presence(name: str) -> str:
        if name not in right_types:
            return f"{left_name}_only"
        return "both" if name in left_types else f"{right_name}_only"

    rows = [
        (name, get_presence(name), left_types.get(name), right_types.get(name))
        for name in left_types | right_types
    ]
    schema = f"column_name string, presence string, {left_name}_type string, {right_name}_type string"
    return create_local_dataframe(left_df.sparkSession, rows, schema)
