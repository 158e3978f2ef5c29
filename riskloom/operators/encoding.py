"""One-hot encoding of categorical columns, with levels fitted on one table and applied to any other."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column, quoted, string_array, string_columns
from riskloom.operators.feature_tables import project_features, with_features
from riskloom.operators.levels import Levels, find_levels
from riskloom.operators.ordering import with_positions
from riskloom.operators.reshape import melt_levels
from riskloom.operators.small_tables import broadcast_if_small
from riskloom.operators.spread import N_ROWS, lookup_join
from riskloom.operators.stages import SavedStage

NULL_LEVEL = "nan"
CATCH_ALL_LEVEL = "(unseen)"

NullFlag = Literal["never", "if_seen", "always"]
UnseenPolicy = Literal["zeros", "catch_all", "error"]


@dataclass(eq=False)
class FlagEncoder(SavedStage, Estimator):
    """One-hot encoder for all string columns not in ``exclude``. No reference level is dropped.

    ``null_flag`` controls when null is encoded as the level ``nan``: ``never`` (null sets no flag),
    ``if_seen`` during fitting, or ``always``. ``unseen`` controls how new levels are handled at transform time:
    encode all ``zeros``, set a trailing ``catch_all`` flag, or raise an ``error``. With ``packed``, the flags are
    returned in the ``features`` array, using one expression per column regardless of its cardinality.
    """

    exclude: Sequence[str] = ()
    null_flag: NullFlag = "if_seen"
    unseen: UnseenPolicy = "zeros"
    packed: bool = False

    def _fit(self, dataset: DataFrame) -> FlagEncoderModel:
        null_level = {"never": None, "if_seen": NULL_LEVEL, "always": NULL_LEVEL}[
            self.null_flag
        ]
        levels = find_levels(dataset, string_columns(dataset, self.exclude), null_level)
        if self.null_flag == "always":
            levels = {
                name: sorted({*col_levels, NULL_LEVEL})
                for name, col_levels in levels.items()
            }
        return FlagEncoderModel(levels, null_level, self.unseen, self.packed)


@dataclass(eq=False)
class FlagEncoderModel(SavedStage, Model):
    """Replaces the encoded columns with one-hot ``<column>_<level>`` flags, appended after all other columns."""

    levels: Levels
    null_level: str | None = NULL_LEVEL
    unseen: UnseenPolicy = "zeros"
    packed: bool = False

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self._checked(dataset)
        keep_cols = [name for name in dataset.columns if name not in self.levels]
        flag_names = [
            f"{name}_{level}"
            for name in self.levels
            for level in self._flag_levels(name)
        ]
        if self.packed:
            flags = F.concat(
                F.array().cast("array<double>"), *map(self._flags, self.levels)
            )
            return with_features(df, flags, flag_names).drop(*self.levels)
        indexed_df = df.withColumns(
            {name: self._flag_index(name) for name in self.levels}
        )
        flags = [
            f"int({quoted(name)} <=> {i})"
            for name in self.levels
            for i in range(len(self._flag_levels(name)))
        ]
        return project_features(indexed_df, keep_cols, list(zip(flag_names, flags)))

    def set_flags(self, df: DataFrame, key: str) -> DataFrame:
        """Return the sparse encoding: the index of the active flag for each row and encoded column."""
        structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                self._flag_index(name).alias("flag_index"),
                F.lit(len(self._flag_levels(name))).alias("n_flags"),
                self._is_unseen(name).alias("is_unseen"),
            )
            for name in self.levels
        ]
        return self._checked(df).select(quoted(key), F.inline(F.array(*structs)))

    def unseen_levels(self, df: DataFrame) -> DataFrame:
        """Return the levels in ``df`` that were not seen during fitting, with their row counts."""
        pairs = [
            F.when(self._is_unseen(name), F.array(F.lit(name), self._value(name)))
            for name in self.levels
        ]
        unseen_df = df.select(
            F.explode(F.array(*pairs).cast("array<array<string>>")).alias("cell")
        ).dropna()
        levels_df = unseen_df.selectExpr("cell[0] AS column_name", "cell[1] AS level")
        return levels_df.groupBy("column_name", "level").agg(F.count("*").alias("n"))

    def n_unseen(self) -> Column:
        """Count, per row, the columns whose level was not seen during fitting."""
        return sum(
            (self._is_unseen(name).cast("int") for name in self.levels), F.lit(0)
        )

    def _checked(self, df: DataFrame) -> DataFrame:
        if self.unseen != "error" or not self.levels:
            return df
        error_messages = [
            F.when(
                self._is_unseen(name),
                F.concat(F.lit(f"{name} has the unseen level "), self._value(name)),
            )
            for name in self.levels
        ]
        first_error = F.coalesce(*error_messages)
        return df.filter(
            F.when(first_error.isNull(), True).otherwise(F.raise_error(first_error))
        )

    def _flag_levels(self, name: str) -> list[str]:
        return (
            [*self.levels[name], CATCH_ALL_LEVEL]
            if self.unseen == "catch_all"
            else self.levels[name]
        )

    def _value(self, name: str) -> Column:
        return F.coalesce(column(name), F.lit(self.null_level))

    def _place(self, name: str) -> Column:
        """Return the value's 1-based level index, 0 if unseen, or null for a null value when ``null_level`` is None."""
        return F.array_position(
            string_array(self.levels[name]), self._value(name)
        ).cast("int")

    def _is_unseen(self, name: str) -> Column:
        return self._place(name).eqNullSafe(0)

    def _flag_index(self, name: str) -> Column:
        catch_all_idx = len(self.levels[name]) if self.unseen == "catch_all" else None
        return F.when(self._is_unseen(name), F.lit(catch_all_idx)).otherwise(
            self._place(name) - 1
        )

    def _flags(self, name: str) -> Column:
        """Build a column's one-hot array by slicing a constant array of zeros with a single 1 in the middle."""
        n_flags = len(self._flag_levels(name))
        zeros = F.array_repeat(F.lit(0.0), n_flags)
        start = n_flags + 1 - F.coalesce(self._flag_index(name), F.lit(n_flags))
        return F.slice(F.concat(zeros, F.array(F.lit(1.0)), zeros), start, n_flags)


def one_hot_encode_by_join(train_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Encode columns of any cardinality, producing the same output as ``set_flags`` with a catch-all flag.

    Levels are indexed in sort order in a distributed lookup table and joined to the unpivoted values.
    Frequent levels are salted to reduce skew.
    """
    columns = string_columns(train_df, [key])
    join_key = F.struct("column_name", "level").alias("cell")
    levels_df = with_positions(
        _melt_and_fill_levels(train_df, columns).distinct().withColumn("n", F.lit(1)),
        ["column_name"],
        "level",
    )
    cardinality_df = broadcast_if_small(
        levels_df.select("column_name", "n_total").distinct()
    )
    long_df = _melt_and_fill_levels(df, columns, key)
    counts_df = long_df.groupBy("column_name", "level").agg(F.count("*").alias(N_ROWS))
    lookup_df = counts_df.join(levels_df, ["column_name", "level"], "left").select(
        join_key, N_ROWS, "n_before"
    )
    return (
        lookup_join(
            long_df.select(quoted(key), "column_name", join_key),
            lookup_df,
            "cell",
            width="1 + length(cell.level) div 32",
        )
        .join(cardinality_df, "column_name", "left")
        .selectExpr(
            quoted(key),
            "column_name",
            "int(coalesce(n_before, n_total, 0)) AS flag_index",
            "int(coalesce(n_total, 0) + 1) AS n_flags",
            "n_before IS NULL AS is_unseen",
        )
    )


def to_dense_flags(sparse_df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Pivot the sparse encoding to one row per ``key``, with a dense one-hot array for each column."""
    flags = F.expr(
        "transform(sequence(0, n_flags - 1), place -> tinyint(place <=> flag_index))"
    )
    grouped = sparse_df.withColumn("flags", flags).groupBy(quoted(key))
    return grouped.pivot("column_name", list(columns)).agg(F.first("flags"))


def find_unseen_levels(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return the levels in ``df`` that are absent from ``train_df``, with row counts. Supports any cardinality."""
    columns = string_columns(train_df)
    counts_df = (
        _melt_and_fill_levels(df, columns)
        .groupBy("column_name", "level")
        .agg(F.count("*").alias("n"))
    )
    return counts_df.join(
        _melt_and_fill_levels(train_df, columns).distinct(),
        ["column_name", "level"],
        "left_anti",
    )


def _melt_and_fill_levels(
    df: DataFrame, columns: Sequence[str], *keep_cols: str
) -> DataFrame:
    return melt_levels(df, columns, keep_cols).fillna({"level": NULL_LEVEL})
