"""Feature table joins and conversions between three formats.

* **Wide**: one column per feature. Produced by aggregations and encoders, and used for storage.
* **Packed**: one ``features`` array of nullable doubles, with the names in its column metadata. Used by
  joins and models to keep query plans narrow regardless of the number of features.
* **Long**: one row per entity and feature, with a schema that does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column, as_double_sql, quoted, string_array
from riskloom.functions.names import feature_column, get_feature_name, sanitize_names
from riskloom.operators.joins import join_all
from riskloom.operators.reshape import union_by_name

FEATURES_COL = "features"
NAMES_METADATA_KEY = "names"

# (feature name, SQL expression) pairs.
FeatureDefinitions = Sequence[tuple[str, str]]


def project_features(
    df: DataFrame, keep_cols: Sequence[str], features: FeatureDefinitions
) -> DataFrame:
    """Return a wide table of ``keep_cols`` followed by the features, with sanitized, unique column names."""
    return df.select(
        *map(column, keep_cols), *_sanitized_feature_columns(features, keep_cols)
    )


def aggregate_features(
    df: DataFrame, key: str, features: FeatureDefinitions
) -> DataFrame:
    """Return a wide table of aggregate features per ``key``, with sanitized, unique column names."""
    return df.groupBy(column(key)).agg(*_sanitized_feature_columns(features, [key]))


def feature_names(packed: DataFrame) -> list[str]:
    """Return the feature names of a packed table in array order."""
    return list(packed.schema[FEATURES_COL].metadata[NAMES_METADATA_KEY])


def with_features(df: DataFrame, values: Column, names: Sequence[str]) -> DataFrame:
    """Add or replace the ``features`` array, storing ``names`` in its column metadata."""
    return df.select(*_non_feature_columns(df), _features_column(values, names))


def pack_features(wide_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Convert a wide table to packed format, treating every column not in ``keep_cols`` as a feature.

    Any features that are already packed are placed last.
    """
    fields = [
        field
        for field in wide_df.schema
        if field.name not in (*keep_cols, FEATURES_COL)
    ]
    values = _to_double_array([as_double_sql(field.name) for field in fields])
    names = [get_feature_name(field) for field in fields]
    if FEATURES_COL in wide_df.columns:
        values = F.concat(values, FEATURES_COL)
        names = names + feature_names(wide_df)
    return wide_df.select(
        *(quoted(name) for name in wide_df.columns if name in keep_cols),
        _features_column(values, names),
    )


def unpack_features(packed: DataFrame) -> DataFrame:
    """Convert a packed table to wide format, with sanitized column names that are unique across the table."""
    features = [
        (name, f"{FEATURES_COL}[{position}]")
        for position, name in enumerate(feature_names(packed))
    ]
    return project_features(
        packed, [name for name in packed.columns if name != FEATURES_COL], features
    )


def explode_features(packed: DataFrame) -> DataFrame:
    """Explode the ``features`` array into one row per element, with its ``position`` and ``value``."""
    # Use posexplode_outer so that Catalyst does not infer a filter that recomputes the array.
    exploded_df = packed.select(
        *_non_feature_columns(packed),
        F.posexplode_outer(FEATURES_COL).alias("position", "value"),
    )
    return exploded_df.filter("position IS NOT NULL")


def map_positions_to_names(
    df: DataFrame, names: Sequence[str], output_col: str = "feature"
) -> DataFrame:
    """Replace the ``position`` column with the name at that position."""
    name_expr = string_array(names)[F.col("position")].alias(output_col)
    return df.select(
        *(
            name_expr if col_name == "position" else quoted(col_name)
            for col_name in df.columns
        )
    )


def to_long(packed: DataFrame) -> DataFrame:
    """Convert a packed table to long format (other columns, ``feature``, ``value``), keeping zeros and nulls."""
    return map_positions_to_names(explode_features(packed), feature_names(packed))


def feature_values(packed: DataFrame, names: Sequence[str]) -> Column:
    """Return an array column of the named features, in the given order."""
    available = feature_names(packed)
    if list(names) == available:
        return F.col(FEATURES_COL)
    positions = {name: position for position, name in enumerate(available)}
    if missing := [name for name in names if name not in positions]:
        raise ValueError(f"The table lacks these features: {missing}")
    return _to_double_array([f"{FEATURES_COL}[{positions[name]}]" for name in names])


def select_features(packed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named features, in the given order."""
    return with_features(packed, feature_values(packed, names), names)


def join_features(dfs: Sequence[DataFrame], key: str, how: str) -> DataFrame:
    """Join packed tables that have one row per key. Features are null where their table has no matching key.

    ``how`` is ``left``, ``inner`` or ``full``. Chained full outer joins would shuffle at every step,
    so ``full`` uses a union and a single aggregation instead.
    """
    array_cols = [f"{FEATURES_COL}_{i}" for i in range(len(dfs))]
    name_lists = [feature_names(df) for df in dfs]
    renamed_dfs = [
        df.withColumnRenamed(FEATURES_COL, col) for df, col in zip(dfs, array_cols)
    ]
    if how == "full":
        union_df = union_by_name(renamed_dfs)
        agg_exprs = [
            F.first(quoted(name), ignorenulls=True).alias(name)
            for name in union_df.columns
            if name != key
        ]
        joined_df = union_df.groupBy(key).agg(*agg_exprs)
    else:
        # Force a sort-merge join: Spark estimates an array's size as one element, so it would broadcast tables
        # far above the broadcast threshold.
        joined_df = join_all(
            [renamed_dfs[0], *(df.hint("merge") for df in renamed_dfs[1:])], key, how
        )
    padded = [
        f"coalesce({col}, array_repeat(double(NULL), {len(names)}))"
        for col, names in zip(array_cols, name_lists)
    ]
    values = F.expr(f"concat({', '.join(padded)})")
    return with_features(
        joined_df, values, [name for names in name_lists for name in names]
    ).drop(*array_cols)


def _sanitized_feature_columns(
    features: FeatureDefinitions, reserved: Sequence[str]
) -> list[Column]:
    names = sanitize_names([feature for feature, _ in features], reserved)
    return [
        feature_column(sql, name, feature)
        for name, (feature, sql) in zip(names, features)
    ]


def _to_double_array(expressions: Sequence[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(expressions)}) AS array<double>)")


def _features_column(values: Column, names: Sequence[str]) -> Column:
    return values.alias(FEATURES_COL, metadata={NAMES_METADATA_KEY: list(names)})


def _non_feature_columns(df: DataFrame) -> list[str]:
    return [quoted(name) for name in df.columns if name != FEATURES_COL]
