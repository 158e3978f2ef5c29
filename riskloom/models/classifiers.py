"""Gradient-boosted tree, random forest and logistic regression learners backed by MLlib."""

from __future__ import annotations

import math
import sys
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import SEED
from riskloom.models.learner import (
    LABEL_COL,
    PROBABILITY_COL,
    Learner,
    TrainingSet,
    model_aucs,
)
from riskloom.operators.feature_tables import (
    FEATURES_COL,
    explode_features,
    feature_names,
    feature_values,
)
from riskloom.operators.stages import FunctionStage, SavedStage

VECTOR_COL = "vector"
PREDICTION_COL = "prediction"
_SHARED_VECTOR_COL = "_shared_vector"

# MLlib does not support missing values. A sentinel below every real value lets a tree split isolate them.
MISSING_SENTINEL = -sys.float_info.max

# The sentinel only works if a feature has enough nulls to fill a bin. Rarer nulls would share a bin with the lowest
# values, so those features also get a missing-value indicator.
MIN_BINS = 16
RARE_FRACTION = 2 / MIN_BINS

# A long, narrow table fits in so few partitions that most cores would idle. Each partition sends its own histograms
# for every tree node, so add partitions only while each has enough rows to justify that overhead.
MIN_ROWS_PER_TASK = 40_000
MAX_SPREAD = 12


@dataclass(eq=False)
class Vectorizer(SavedStage, Transformer):
    """Assembles an MLlib ``vector`` column from features selected by name from a packed table.

    Nulls are replaced with ``missing``, or raise an error if it is None. A 0/1 missing-value indicator is
    appended for each feature in ``flagged``.
    """

    features: Sequence[str]
    missing: float | None = MISSING_SENTINEL
    flagged: Sequence[str] = ()

    def sources(self) -> list[int]:
        """Return the index of the source feature for each vector element."""
        positions = {name: position for position, name in enumerate(self.features)}
        return [*range(len(self.features)), *(positions[name] for name in self.flagged)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        on_null = (
            F.raise_error("This model needs its gaps filled first.")
            if self.missing is None
            else F.lit(self.missing)
        )
        filled = F.transform(
            feature_values(dataset, self.features),
            lambda value: F.coalesce(value, on_null),
        )
        indicators = F.transform(
            feature_values(dataset, self.flagged),
            lambda value: value.isNull().cast("double"),
        )
        # MLlib picks split thresholds from a sample, which may have no nulls. Binary attributes need no threshold.
        binary_attrs = [
            {"idx": len(self.features) + i} for i in range(len(self.flagged))
        ]
        metadata = (
            {
                "ml_attr": {
                    "attrs": {"binary": binary_attrs},
                    "num_attrs": len(self.sources()),
                }
            }
            if binary_attrs
            else {}
        )
        vector = array_to_vector(F.concat(filled, indicators)).alias(
            VECTOR_COL, metadata=metadata
        )
        return dataset.drop(VECTOR_COL).select("*", vector)


def keep_probability(scored: DataFrame) -> DataFrame:
    """Extract the positive-class probability and drop the other MLlib columns."""
    # A random forest trained without positive labels has no probability entry for class 1.
    positive_prob = F.coalesce(
        F.get(vector_to_array(F.col(PROBABILITY_COL)), 1), F.lit(0.0)
    )
    return scored.withColumn(PROBABILITY_COL, positive_prob).drop(
        VECTOR_COL, "rawPrediction", PREDICTION_COL
    )


def vector_aucs(
    models: Sequence[PipelineModel], prepared_df: DataFrame
) -> list[float | None]:
    """Compute ``model_aucs`` on rows that already have ``label`` and ``vector`` columns.

    Vectorizing costs far more than scoring, so all models reuse the same vector. They must come from one
    training set, whose vector layout ``prepared_df`` must match.
    """
    pipelines = [
        PipelineModel([FunctionStage.of(_use_shared_vector), *model.stages[1:]])
        for model in models
    ]
    return model_aucs(
        pipelines,
        prepared_df.withColumnRenamed(VECTOR_COL, _SHARED_VECTOR_COL),
        LABEL_COL,
    )


def _use_shared_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn(VECTOR_COL, F.col(_SHARED_VECTOR_COL))


class _VectorLearner(Learner):
    _caches_own_copy = True
    _missing: ClassVar[float | None] = MISSING_SENTINEL

    @abstractmethod
    def _estimator(self, data: TrainingSet) -> Estimator:
        """Build the MLlib estimator from this learner's hyperparameters."""

    def _as_input(self, labelled_df: DataFrame, flagged: Sequence[str]) -> DataFrame:
        vectorizer = Vectorizer(feature_names(labelled_df), self._missing, flagged)
        return vectorizer.transform(labelled_df).drop(FEATURES_COL)

    def task_count(self, n_rows: int, n_features: int) -> int:
        return max(
            super().task_count(n_rows, n_features),
            min(n_rows // MIN_ROWS_PER_TASK, MAX_SPREAD),
        )

    def _flagged(self, packed: DataFrame, n_rows: int) -> Sequence[str]:
        if self._missing is None:
            return ()
        names = feature_names(packed)
        nulls_df = explode_features(packed.select(FEATURES_COL)).filter("value IS NULL")
        return [
            names[i]
            for i, n in sorted(nulls_df.groupBy("position").count().collect())
            if n < RARE_FRACTION * n_rows
        ]

    def train(self, data: TrainingSet) -> PipelineModel:
        vectorizer = Vectorizer(data.features, self._missing, data.flagged)
        return PipelineModel(
            [
                vectorizer,
                self._estimator(data).fit(data.rows),
                FunctionStage.of(keep_probability),
            ]
        )

    def aucs(
        self,
        models: Sequence[PipelineModel],
        packed: DataFrame,
        label_col: str,
        prepared_df: DataFrame,
    ) -> list[float | None]:
        return vector_aucs(models, prepared_df)

    def laid_out_like(
        self, data: TrainingSet, packed: DataFrame, label_col: str
    ) -> DataFrame:
        """Convert ``packed`` to the training set's ``label`` and ``vector`` format, for ``vector_aucs``."""
        vectorized_df = Vectorizer(
            data.features, self._missing, data.flagged
        ).transform(packed)
        return vectorized_df.select(F.col(label_col).alias(LABEL_COL), VECTOR_COL)

    def narrowed(self, data: TrainingSet, features: Sequence[str]) -> TrainingSet:
        """Select a subset of a training set's features, preserving their order and reusing its cache."""
        selected = set(features)
        indices = [
            i
            for i, name in enumerate([*data.features, *data.flagged])
            if name in selected
        ]
        slicer = VectorSlicer(inputCol="whole", outputCol=VECTOR_COL, indices=indices)
        return replace(
            data,
            rows=slicer.transform(
                data.rows.withColumnRenamed(VECTOR_COL, "whole")
            ).drop("whole"),
            features=[name for name in data.features if name in selected],
            flagged=[name for name in data.flagged if name in selected],
        )


@dataclass(frozen=True)
class BoostedTrees(_VectorLearner):
    """Gradient-boosted tree classifier with log loss.

    MLlib grows trees level-wise, so ``depth`` is the smallest depth that allows ``max_leaves`` leaves.
    ``feature_share`` is the fraction of features sampled per split, and ``row_share`` the fraction of rows
    sampled per tree. ``min_gain`` is the minimum gain required to split, and ``bins`` the maximum number of
    histogram bins per feature.
    """

    trees: int = 100
    max_leaves: int = 31
    learning_rate: float = 0.1
    min_leaf_rows: int = 40
    feature_share: float = 0.5
    row_share: float = 1.0
    min_gain: float = 0.0
    bins: int = 32
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.bins < MIN_BINS:
            raise ValueError(
                f"With fewer than {MIN_BINS} bins, gaps could not be told from low values."
            )

    @property
    def depth(self) -> int:
        """Maximum tree depth, derived from ``max_leaves``."""
        return (self.max_leaves - 1).bit_length()

    def _estimator(self, data: TrainingSet) -> Estimator:
        return GBTClassifier(**self._mllib_settings())

    def _as_read(self, prepared_df: DataFrame) -> DataFrame:
        """Reproduce MLlib's input validation query so that its result can be cached.

        MLlib validates every value three times per fit, which costs more than training a small ensemble. Spark only
        uses the cache if the two query plans match exactly, including error messages. Otherwise the cache is never
        materialized and each fit repeats the validation.
        """
        label = F.col(LABEL_COL).cast("double")
        vector = F.col(VECTOR_COL)
        has_non_finite = F.exists(
            F.unwrap_udt(vector)["values"],
            lambda value: F.isnan(value) | (value == -math.inf) | (value == math.inf),
        )
        label_error = F.concat(F.lit("Labels MUST be in {0, 1}, but got "), label)
        vector_error = F.concat(
            F.lit("Vector values MUST NOT be NaN or Infinity, but got "),
            vector.cast("string"),
        )
        return prepared_df.withColumn(LABEL_COL, label).select(
            F.when(
                label.isNull() | F.isnan(label),
                F.raise_error("Labels MUST NOT be Null or NaN"),
            )
            .when((label != 0) & (label != 1), F.raise_error(label_error))
            .otherwise(label),
            F.lit(1.0),
            F.when(vector.isNull(), F.raise_error("Vectors MUST NOT be Null"))
            .when(has_non_finite, F.raise_error(vector_error))
            .otherwise(vector),
        )

    def _mllib_settings(self) -> dict:
        return {
            "featuresCol": VECTOR_COL,
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "stepSize": self.learning_rate,
            "minInstancesPerNode": self.min_leaf_rows,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "subsamplingRate": self.row_share,
            "minInfoGain": self.min_gain,
            "maxBins": self.bins,
            "seed": self.seed,
        }


@dataclass(frozen=True)
class BoostedRegression(BoostedTrees):
    """Gradient-boosted tree regressor with squared error loss. The fitted model adds ``prediction``."""

    def _estimator(self, data: TrainingSet) -> Estimator:
        return GBTRegressor(**self._mllib_settings())

    def train(self, data: TrainingSet) -> PipelineModel:
        return PipelineModel(super().train(data).stages[:-1])


@dataclass(frozen=True)
class RandomForest(_VectorLearner):
    """Random forest classifier that samples sqrt(n_features) features per split."""

    trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 10
    seed: int = SEED

    def _estimator(self, data: TrainingSet) -> Estimator:
        return RandomForestClassifier(
            featuresCol=VECTOR_COL,
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            # Avoid traversing every tree from the root again for each row at each level.
            cacheNodeIds=True,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Logistic(_VectorLearner):
    """L2-regularized logistic regression. Features must not contain nulls.

    Minimizes the summed log loss plus ``penalty`` times half the squared L2 norm of the weights; the intercept
    is not penalized. Training stops when an iteration improves that sum by less than ``tolerance``. A tolerance
    on the mean loss would stop earlier on larger tables, before the weights of rare levels have converged.
    """

    penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 5e-5

    _missing = None

    def _estimator(self, data: TrainingSet) -> Estimator:
        return LogisticRegression(
            featuresCol=VECTOR_COL,
            family="binomial",
            regParam=self.penalty / data.n_rows,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance / data.n_rows,
        )


def get_boosted_stages(
    model: PipelineModel,
) -> tuple[Vectorizer, GBTClassificationModel]:
    """Return the vectorizer and GBT classifier stages of a fitted pipeline."""
    for stage, next_stage in zip(model.stages, model.stages[1:]):
        if isinstance(next_stage, GBTClassificationModel):
            return stage, next_stage
    raise TypeError("The pipeline holds no boosted-tree classifier.")
