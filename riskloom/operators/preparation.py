"""Preprocessing stages that drop, impute and scale columns, fitted on training data only.

Each stage is fitted in one aggregation. Its transform is a projection with the fitted values inlined,
so it works on both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    FLOATING_TYPES,
    sql_literal,
    numeric_columns,
    as_double_sql,
    quoted,
    string_columns,
)
from riskloom.functions.names import feature_column, get_feature_name
from riskloom.operators.feature_tables import pack_features
from riskloom.operators.profiling import missing_counts, summarize_columns
from riskloom.operators.reshape import melt_levels
from riskloom.operators.stages import SavedStage

MISSING_SUFFIX = "_is_null"

# Clamp the mean to [min, max]. Rounding can shift the mean of a constant column slightly,
# and scaling would amplify that error to the full range.
BOUNDED_MEAN_SQL = "least(greatest(avg(double({})), min({})), max({}))"


def replace_columns(
    frame: DataFrame, replacements: Mapping[str, str | None]
) -> DataFrame:
    """Replace columns with SQL expressions, preserving order and feature names. ``None`` drops a column."""
    if missing_cols := sorted(set(replacements) - set(frame.columns)):
        raise ValueError(f"The table lacks these columns: {missing_cols}")
    projections = [
        (replacements.get(field.name, quoted(field.name)), field)
        for field in frame.schema
    ]
    return frame.select(
        *(
            feature_column(sql, field.name, get_feature_name(field))
            for sql, field in projections
            if sql
        )
    )


def with_missing_flags(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``<column>_is_null`` indicator for each column to record missing values before imputation."""
    dtypes = dict(frame.dtypes)
    exprs = {
        name: as_double_sql(name) if dtypes[name] in FLOATING_TYPES else quoted(name)
        for name in columns
    }
    return frame.selectExpr(
        "*",
        *(
            f"{sql} IS NULL AS {quoted(name + MISSING_SUFFIX)}"
            for name, sql in exprs.items()
        ),
    )


@dataclass(eq=False)
class SparseColumnDropper(SavedStage, Estimator):
    """Identifies columns that are missing in strictly more than ``max_missing_share`` of the rows."""

    exclude: Sequence[str] = ()
    max_missing_share: float = 0.2

    def _fit(self, dataset: DataFrame) -> ColumnDropper:
        missing_counts_df = missing_counts(dataset.drop(*self.exclude))
        sparse_columns_df = missing_counts_df.filter(
            F.col("missing_share") > self.max_missing_share
        )
        return ColumnDropper([row.column_name for row in sparse_columns_df.collect()])


@dataclass(eq=False)
class ColumnDropper(SavedStage, Model):
    """Drops the listed columns, raising ``ValueError`` if any is absent."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return replace_columns(dataset, dict.fromkeys(self.columns))


@dataclass(eq=False)
class ModeImputer(SavedStage, Estimator):
    """Computes the mode of each string column not in ``exclude``, breaking ties by the smallest value."""

    exclude: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        columns = string_columns(dataset, self.exclude)
        if not columns:
            return ModeImputerModel({})
        counts_df = (
            melt_levels(dataset, columns)
            .dropna()
            .groupBy("column_name", "level")
            .agg(F.count("*").alias("n"))
        )
        modes_df = counts_df.groupBy("column_name").agg(
            F.min_by("level", F.struct(-F.col("n"), "level"))
        )
        return ModeImputerModel(dict(modes_df.collect()))


@dataclass(eq=False)
class ModeImputerModel(SavedStage, Model):
    """Imputes null categories with the training mode. Columns that were all null in training are unchanged."""

    modes: dict[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        replacements = {
            name: f"coalesce({quoted(name)}, {sql_literal(mode)})"
            for name, mode in self.modes.items()
        }
        return replace_columns(dataset, replacements)


@dataclass(eq=False)
class MeanImputer(SavedStage, Estimator):
    """Computes the mean of each numeric column not in ``exclude``.

    Columns with no training values are dropped, or kept as all-null columns if ``keep_empty`` is set.
    """

    exclude: Sequence[str] = ()
    keep_empty: bool = False

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        columns = numeric_columns(dataset, self.exclude)
        means = (
            summarize_columns(dataset, columns, mean=BOUNDED_MEAN_SQL).collect()
            if columns
            else []
        )
        return MeanImputerModel(dict(means), self.keep_empty)


@dataclass(eq=False)
class MeanImputerModel(SavedStage, Model):
    """Imputes missing numeric values with the training mean and casts the columns to double."""

    means: dict[str, float | None]
    keep_empty: bool = False

    def _transform(self, dataset: DataFrame) -> DataFrame:
        empty_column_sql = "double(NULL)" if self.keep_empty else None
        replacements = {
            name: (
                empty_column_sql
                if mean is None
                else f"coalesce({as_double_sql(name)}, {sql_literal(mean)})"
            )
            for name, mean in self.means.items()
        }
        return replace_columns(dataset, replacements)


@dataclass(eq=False)
class RangeScaler(SavedStage, Estimator):
    """Computes the minimum and maximum of each numeric column not in ``exclude``."""

    exclude: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> RangeScalerModel:
        columns = numeric_columns(dataset, self.exclude)
        if not columns:
            return RangeScalerModel({})
        bounds_df = summarize_columns(
            dataset, columns, low="double(min({}))", high="double(max({}))"
        )
        return RangeScalerModel(
            {name: (low, high) for name, low, high in bounds_df.collect()}
        )


@dataclass(eq=False)
class RangeScalerModel(SavedStage, Model):
    """Scales each training range to [0, 1] without clipping. Nulls are preserved; a zero range is treated as 1."""

    bounds: dict[str, tuple[float | None, float | None]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        replacements = dict.fromkeys(self.bounds, "double(NULL)")
        for name, (low, high) in self.bounds.items():
            if low is not None:
                replacements[name] = (
                    f"({as_double_sql(name)} - {sql_literal(low)}) / {sql_literal(high - low or 1)}"
                )
        return replace_columns(dataset, replacements)


@dataclass(eq=False)
class FeaturePacker(SavedStage, Estimator):
    """Records all columns not in ``exclude`` as features, in their current order."""

    exclude: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> FeaturePackerModel:
        return FeaturePackerModel(
            [name for name in dataset.columns if name not in self.exclude]
        )


@dataclass(eq=False)
class FeaturePackerModel(SavedStage, Model):
    """Packs the fitted feature columns. Other columns pass through and never become features."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = [
            name for name in dataset.columns if name not in self.columns
        ]
        return pack_features(
            dataset.selectExpr(*map(quoted, [*passthrough_cols, *self.columns])),
            passthrough_cols,
        )
