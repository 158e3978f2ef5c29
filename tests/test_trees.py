import itertools
import math
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from riskloom.models.classifiers import (
    BoostedTrees,
    Logistic,
    RandomForest,
    Vectorizer,
    get_boosted_stages,
)
from riskloom.models.learner import MAX_PARTITION_CELLS, model_auc, partition_count
from riskloom.operators.feature_tables import pack_features, select_features
from riskloom.operators.metrics import exact_auc
from riskloom.operators.small_tables import create_local_dataframe
from tests.support import NAN, rows

SMALL_TREES = BoostedTrees(trees=4, max_leaves=16, min_leaf_rows=5, feature_share=1.0)


@pytest.fixture(scope="module")
def gap_share():
    return 0.3


@pytest.fixture(scope="module")
def packed(spark, gap_share):
    """Return a packed feature table whose label depends on a feature interaction and on missingness."""
    rng = np.random.default_rng(0)
    a, b, noise = rng.normal(size=(3, 1200))
    with_missing = np.where(rng.random(1200) < gap_share, NAN, rng.normal(size=1200))
    labels = (
        a + a * b + 2 * np.isnan(with_missing) + rng.normal(size=1200) / 2 > 1
    ).astype(int)
    schema = (
        "id long, y int, a double, b double, gappy double, noise double, constant int"
    )
    return pack_features(
        create_local_dataframe(
            spark,
            zip(range(1200), labels, a, b, with_missing, noise, [1] * 1200),
            schema,
        ),
        ["id", "y"],
    )


@pytest.fixture(scope="module")
def model(packed):
    return SMALL_TREES.fit(packed.filter("id < 800"), "y", ["id"])


@pytest.fixture(scope="module")
def nodes(spark, model, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("trees") / "model")
    get_boosted_stages(model)[1].save(path)
    return {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{path}/data").collect()
    }


def test_partition_size_is_bounded_for_any_row_count():
    for n_rows in (1, 10**4, 10**7, 10**10):
        assert n_rows * 500 / partition_count(n_rows, 500) <= MAX_PARTITION_CELLS


def test_tree_models_learn_from_feature_values_and_missingness(packed, model):
    train_df = packed.filter("id < 800")
    holdout_df = packed.filter("id >= 800")
    assert model_auc(model, holdout_df, "y") > 0.85
    assert (
        model_auc(RandomForest(trees=20).fit(train_df, "y", ["id"]), holdout_df, "y")
        > 0.85
    )
    assert (
        model_auc(
            SMALL_TREES.fit(select_features(train_df, ["gappy"]), "y", ["id"]),
            holdout_df,
            "y",
        )
        > 0.7
    )


def test_predictions_are_unchanged_by_input_order_and_save_load(
    packed, model, tmp_path
):
    SMALL_TREES.fit(
        packed.filter("id < 800").orderBy(F.rand(3)).repartition(5), "y", ["id"]
    ).save(str(tmp_path / "m"))
    reordered_df = select_features(packed, ["constant", "noise", "gappy", "b", "a"])
    scored_df = PipelineModel.load(str(tmp_path / "m")).transform(reordered_df)
    assert rows(scored_df.select("id", "probability")) == rows(
        model.transform(packed).select("id", "probability")
    )


def test_random_forest_caches_node_ids_without_changing_trees(packed):
    forest = RandomForest(trees=5)
    with forest.training_set(packed, "y", ["id"]) as data:
        cached_model = forest.train(data).stages[1]
        uncached_model = forest._estimator(data).setCacheNodeIds(False).fit(data.rows)
    assert cached_model.getCacheNodeIds()
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )


def test_logistic_regression_rejects_missing_values(packed):
    with pytest.raises(Exception, match="gaps filled"):
        Logistic().fit(packed, "y", ["id"])


@pytest.mark.parametrize("learner", [Logistic(), RandomForest(trees=3)])
def test_single_class_fit_predicts_that_class_with_certainty(packed, learner):
    complete_df = select_features(packed, ["a", "b"])
    for label in (0, 1):
        scored_df = learner.fit(
            complete_df.filter(F.col("y") == label), "y", ["id"]
        ).transform(complete_df)
        assert rows(scored_df.select("probability").distinct()) == [(label,)]


def test_boosted_trees_defaults_and_depth_derived_from_max_leaves():
    assert (
        BoostedTrees().trees,
        BoostedTrees().max_leaves,
        BoostedTrees().learning_rate,
    ) == (100, 31, 0.1)
    assert [
        BoostedTrees(max_leaves=leaves).depth for leaves in (2, 31, 32, 33, 150)
    ] == [1, 5, 5, 6, 8]


@pytest.mark.parametrize(("n_rows", "n_partitions"), [(1000, 2), (240_000, 6)])
def test_narrow_training_set_partition_count_scales_with_row_count(
    spark, n_rows, n_partitions
):
    narrow_df = pack_features(
        spark.range(n_rows).selectExpr("id", "int(id % 2) AS y", "id % 7 AS x"),
        ["id", "y"],
    )
    with SMALL_TREES.training_set(narrow_df, "y", ["id"]) as data:
        assert (
            data.rows.select(F.spark_partition_id()).distinct().count()
            == data.n_partitions
            == n_partitions
        )


def test_model_auc_scores_each_row_once(packed, model, monkeypatch):
    def count_udf_calls(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("UDF(")

    def spy_exact_auc(*args):
        auc_dfs.append(exact_auc(*args))
        return auc_dfs[-1]

    checkpointed_df = packed.localCheckpoint()
    auc_dfs = []
    monkeypatch.setattr("riskloom.models.learner.exact_auc", spy_exact_auc)
    model_auc(model, checkpointed_df, "y")
    assert (
        count_udf_calls(auc_dfs[0])
        == count_udf_calls(model.transform(checkpointed_df).select("probability"))
        > 0
    )
    assert count_udf_calls(auc_dfs[0]) < count_udf_calls(
        exact_auc(model.transform(checkpointed_df), "probability", "y")
    )


@pytest.fixture
def vectorized(monkeypatch):
    """Record the column names of every DataFrame that Vectorizer transforms."""
    recorded_columns = []
    original_transform = Vectorizer._transform

    def spy_transform(self, dataset):
        recorded_columns.append(dataset.columns)
        return original_transform(self, dataset)

    monkeypatch.setattr(Vectorizer, "_transform", spy_transform)
    return recorded_columns
