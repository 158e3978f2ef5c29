"""Base learner interface, training set preparation and model evaluation.

A learner is a frozen dataclass of hyperparameters, so a search can vary them with ``dataclasses.replace``.
Fitting returns a ``PipelineModel`` that takes a packed table and, for a classifier, adds ``probability``.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.feature_tables import FEATURES_COL, feature_names
from riskloom.operators.metrics import exact_auc
from riskloom.operators.reshape import melt_numeric
from riskloom.workspace import temporary_checkpoint

LABEL_COL = "label"
PROBABILITY_COL = "probability"
FOLD_COL = "fold"

# Approximate limit on feature values per training partition (256 MB of doubles).
MAX_PARTITION_CELLS = 32_000_000
MIN_PARTITIONS = 2


def partition_count(n_rows: int, n_features: int) -> int:
    """Return the minimum partition count. It depends only on data size, so fits are reproducible across clusters."""
    return max(math.ceil(n_rows * n_features / MAX_PARTITION_CELLS), MIN_PARTITIONS)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training data in a learner's input format, reusable across fits.

    ``flagged`` lists the features that also have a missing-value indicator.
    """

    rows: DataFrame
    features: Sequence[str]
    n_rows: int
    n_partitions: int
    flagged: Sequence[str] = ()

    def without_fold(self, fold: int) -> TrainingSet:
        """Return the training set with ``fold`` held out, reusing the same cache."""
        train_df = self.rows.filter(F.col(FOLD_COL) != fold)
        return replace(self, rows=train_df, n_rows=train_df.count())


class Learner(ABC):
    """Base class for model configurations that can be fitted to a packed table."""

    _caches_own_copy: ClassVar[bool] = False

    @abstractmethod
    def train(self, data: TrainingSet) -> PipelineModel:
        """Fit a model on data prepared by ``training_set``."""

    @abstractmethod
    def _as_input(self, labelled_df: DataFrame, flagged: Sequence[str]) -> DataFrame:
        """Convert ``label`` and ``features`` to the input format of ``train``, keeping the other columns."""

    def _flagged(self, packed: DataFrame, n_rows: int) -> Sequence[str]:
        """Return the features that need a missing-value indicator."""
        return ()

    def _as_read(self, prepared_df: DataFrame) -> DataFrame:
        """Return the query that ``train`` uses to read its input."""
        return prepared_df

    def task_count(self, n_rows: int, n_features: int) -> int:
        """Return the number of training partitions, which is also the number of tasks per pass."""
        return partition_count(n_rows, n_features)

    def aucs(
        self,
        models: Sequence[PipelineModel],
        packed: DataFrame,
        label_col: str,
        prepared_df: DataFrame,
    ) -> list[float | None]:
        """Compute ``model_aucs`` for models that share a training set. ``prepared_df`` is ``packed`` in its format."""
        return model_aucs(models, packed, label_col)

    def fit(
        self, packed: DataFrame, label_col: str, keys: Sequence[str]
    ) -> PipelineModel:
        """Fit one model on all of ``packed``. ``keys`` must uniquely identify its rows."""
        with self.training_set(
            packed, label_col, keys, cached=not self._caches_own_copy
        ) as data:
            return self.train(data)

    @contextmanager
    def training_set(
        self,
        packed: DataFrame,
        label_col: str,
        keys: Sequence[str],
        fold: Column | int = 0,
        cached: bool = True,
    ) -> Iterator[TrainingSet]:
        """Yield a training set that is partitioned and sorted by key, and checkpointed until the context exits.

        The keys determine the layout, so the fit is independent of how the table was stored. The checkpoint
        truncates the lineage for a fit's many short jobs and survives executor loss. Disable ``cached`` for a long
        fit that caches its own copy, since the two copies would compete for memory.
        """
        features = feature_names(packed)
        n_rows = packed.count()
        if not n_rows or not features:
            raise ValueError(
                f"Cannot fit on {n_rows} rows with {len(features)} features."
            )
        n_partitions = self.task_count(n_rows, len(features))
        flagged = self._flagged(packed, n_rows)
        sort_keys = {f"_key_{i}": F.col(key) for i, key in enumerate(keys)}
        exprs = {
            **sort_keys,
            LABEL_COL: F.col(label_col).cast("double"),
            FOLD_COL: F.lit(fold),
        }
        input_df = self._as_input(
            packed.select(
                *(expr.alias(name) for name, expr in exprs.items()), FEATURES_COL
            ),
            flagged,
        )
        sorted_df = (
            input_df.repartition(n_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop(*sort_keys)
        )
        with temporary_checkpoint(sorted_df, cached) as checkpointed_df:
            yield TrainingSet(checkpointed_df, features, n_rows, n_partitions, flagged)

    @contextmanager
    def read_once(self, data: TrainingSet) -> Iterator[TrainingSet]:
        """Cache the input query of ``train`` for reuse across fits, and unpersist it on exit."""
        cached_df = self._as_read(data.rows).persist()
        try:
            yield data
        finally:
            cached_df.unpersist()


def chain_models(*models: Transformer) -> PipelineModel:
    """Concatenate fitted stages and pipelines into one flat pipeline."""
    stage_lists = [
        model.stages if isinstance(model, PipelineModel) else [model]
        for model in models
    ]
    return PipelineModel([stage for stages in stage_lists for stage in stages])


def model_auc(model: Transformer, df: DataFrame, label_col: str) -> float | None:
    """Return a classifier's exact ROC AUC on ``df``, or None if there is only one class or no valid scores."""
    return (
        exact_auc(_score_once(model, df, [label_col]), "value", label_col)
        .collect()[0]
        .auc
    )


def model_auc_by(
    model: Transformer, df: DataFrame, label_col: str, group_col: str
) -> dict[object, float | None]:
    """Compute the exact ROC AUC per value of a low-cardinality column, such as the split, in one pass."""
    auc_df = exact_auc(
        _score_once(model, df, [label_col, group_col]), "value", label_col, [group_col]
    )
    return dict(auc_df.select(group_col, "auc").collect())


def model_aucs(
    models: Sequence[Transformer], df: DataFrame, label_col: str
) -> list[float | None]:
    """Compute the exact ROC AUC of each classifier on a packed table in one pass."""
    score_cols = [f"_score_{i}" for i in range(len(models))]
    for score_col, model in zip(score_cols, models):
        df = model.transform(df).withColumnRenamed(PROBABILITY_COL, score_col)
    auc_df = exact_auc(
        melt_numeric(df, score_cols, [label_col], "model"),
        "value",
        label_col,
        ["model"],
    )
    return list(map(dict(auc_df.select("model", "auc").collect()).get, score_cols))


def _score_once(
    model: Transformer, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return the probability as ``value``. The explode blocks predicate pushdown, which would run the model twice."""
    return model.transform(df).select(
        *keep_cols, F.explode_outer(F.array(PROBABILITY_COL)).alias("value")
    )
