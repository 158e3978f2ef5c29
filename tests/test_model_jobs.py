"""End-to-end tests for the model jobs, using reduced search and training budgets."""

import inspect

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskloom.models.classifiers import BoostedTrees
from riskloom.operators.feature_tables import to_long
from riskloom.plans import (
    dataset,
    scoring,
    tree_models,
)
from riskloom.plans.applications_sql import BASELINE_FEATURES, JOINT_ENCODING
from riskloom.plans.dataset_sql import DATASET_VALUES
from riskloom.plans.splits import split_and_save_applications
from riskloom.sources.artifacts import write_settings
from riskloom.sources.csv_files import read_submission
from riskloom.sources.tables import read_stored, read_unlabelled
from tests.support import (
    assert_matches_sql,
    copy_data,
    newton_logistic,
    pairwise_auc,
    rows,
    run_sql,
)


@pytest.fixture(scope="module")
def dataset_dir(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("dataset"))
    dataset.modeling_dataset(spark, data_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def few_trees(spark, tmp_path_factory):
    settings_dir = str(tmp_path_factory.mktemp("settings"))
    write_settings(spark, BoostedTrees(trees=6), settings_dir)
    return settings_dir


@pytest.fixture(scope="module")
def check_scores(spark, data_dir):
    """Return a check that each applicant is scored once, using the shared split, and the score split is submitted."""
    unlabelled_rows = [
        (key, None, "score") for key, *_ in read_unlabelled(spark, data_dir).collect()
    ]
    expected = sorted(
        rows(split_and_save_applications(spark, data_dir)) + unlabelled_rows
    )

    def check(result_df, output_dir, submitted="probability"):
        assert rows(result_df.select("sk_id_curr", "target", "split")) == expected
        submission_df = read_submission(spark, f"{output_dir}/submission")
        assert rows(submission_df) == rows(
            result_df.where("split = 'score'").select("sk_id_curr", submitted)
        )
        scores = result_df.toPandas()
        assert scores.probability.between(0, 1).all()
        return scores

    return check


def auc_for_splits(scores, *splits, column="probability"):
    split_scores = scores[scores.split.isin(splits)]
    return pairwise_auc(split_scores.target, split_scores[column])


def assert_saved_model_reproduces_submission(spark, data_dir, model_dir):
    rescored_df = scoring.score_new_applicants(spark, data_dir, str(model_dir))
    assert dict(rescored_df.collect()) == pytest.approx(
        dict(read_submission(spark, f"{model_dir}/submission").collect())
    )


def test_stored_splits_share_schema_and_preserve_feature_names(
    spark, data_dir, dataset_dir
):
    partition_dirs = [
        f"{dataset_dir}/dataset/v1/split={name}"
        for name in ("train", "dev", "test", "score")
    ]
    schemas = [
        spark.read.parquet(partition_dir).schema for partition_dir in partition_dirs
    ]
    assert all(schema == schemas[0] for schema in schemas)
    assert len({name.lower() for name in schemas[0].names}) == len(schemas[0])
    stored_df = to_long(dataset.read_dataset(spark, dataset_dir))
    assert_matches_sql(
        stored_df.select("sk_id_curr", "feature", "target", "value"),
        DATASET_VALUES,
        data_dir,
    )


def test_logistic_scores_match_regularized_reference_model(spark, any_data_dir):
    features = (
        run_sql(BASELINE_FEATURES, any_data_dir)
        .to_pandas()
        .pivot(index="sk_id_curr", columns="feature")
    )
    scores = (
        tree_models.logistic_regression_scores(spark, any_data_dir)
        .orderBy("sk_id_curr")
        .toPandas()
    )
    x = features.to_numpy()
    is_labelled = scores.target.notna()
    reference_model = newton_logistic(
        x[is_labelled], scores.target[is_labelled].to_numpy(), penalty=1
    )
    np.testing.assert_allclose(scores.probability, reference_model(x), rtol=3e-3)


def test_calibration_preserves_ranking_and_matches_default_rate(spark, data_dir):
    labels = pd.read_parquet(
        f"{data_dir}/application_train.parquet", columns=["sk_id_curr", "target"]
    )
    scores = scoring.sigmoid_calibration(spark, data_dir).toPandas()
    assert (scores.score.isna() == scores.calibrated.isna()).all()
    labelled = scores.dropna().merge(labels).sort_values("score")
    assert labelled.calibrated.is_monotonic_increasing
    assert labelled.calibrated.mean() == pytest.approx(
        labelled.target.mean(), abs=1 / len(labelled)
    )


def test_model_imputation_outperforms_mean_and_preserves_observed_values(
    spark, data_dir, tmp_path
):
    imputed = tree_models.model_impute_external_score(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert (
        imputed.filled.equals(imputed.observed.fillna(imputed.prediction))
        and imputed.filled.notna().all()
    )
    mse = read_stored(spark, tmp_path, "errors").toPandas().set_index("predictor").mse
    assert mse["prediction"] == pytest.approx(
        ((imputed.prediction - imputed.observed) ** 2).mean()
    )
    assert mse["prediction"] < 0.9 * mse["mean"] and mse["mean"] == pytest.approx(
        imputed.observed.var(ddof=0)
    )


def test_dense_input_state_is_fitted_on_labelled_applicants(spark, damaged_data_dir):
    state = (
        dataset.fitted_state_roundtrip(spark, damaged_data_dir)
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    values = (
        run_sql(DATASET_VALUES, damaged_data_dir).to_pandas().dropna(subset="target")
    )
    values = values.pivot(index="sk_id_curr", columns="feature", values="value")
    fill_values = values.mean().mask(
        values.columns.str.startswith(dataset.HISTORY_PREFIXES), 0
    )
    expected = pd.concat(
        [
            fill_values,
            values.fillna(fill_values).min(),
            values.fillna(fill_values).max(),
        ],
        axis=1,
    )
    np.testing.assert_allclose(
        state[["fill", "min_value", "max_value"]], expected, rtol=1e-9
    )
    assert sorted(state.position.dropna()) == list(range(len(state) - 1)) and np.isnan(
        state.position["own_car_age"]
    )


def test_saved_model_scores_consistently_with_missing_or_unseen_levels(
    spark, data_dir, tmp_path, check_scores
):
    model_dir = str(tmp_path / "model")
    scores = check_scores(
        scoring.score_with_saved_model(spark, data_dir, model_dir, trees=8), model_dir
    )
    train, test = (
        pd.read_parquet(f"{data_dir}/application_{name}.parquet")
        for name in ("train", "test")
    )
    n_unseen = sum(
        test[name].notna() & ~test[name].isin(train[name])
        for name in test.select_dtypes(exclude="number")
    )
    scores_by_id = scores.set_index("sk_id_curr")
    assert (
        list(scores_by_id.n_unseen[test.sk_id_curr]) == list(n_unseen)
        and scores.n_unseen.sum() == n_unseen.sum() > 0
    )

    def make_small_batch(name, table):
        if name == "previous_application":
            unseen_level_row = pa.table(
                {
                    "sk_id_prev": [-1],
                    "sk_id_curr": [-1],
                    "channel_type": ["A new channel"],
                }
            )
            batch_history = table.filter(
                pc.field("sk_id_curr").isin(list(test.sk_id_curr[:5]))
            )
            return pa.concat_tables(
                [batch_history, unseen_level_row], promote_options="default"
            )
        return table.slice(0, {"application_train": 0, "application_test": 5}.get(name))

    rescored_df = scoring.score_new_applicants(
        spark, copy_data(data_dir, tmp_path, make_small_batch), model_dir
    )
    assert dict(rescored_df.collect()) == pytest.approx(
        scores_by_id.probability[test.sk_id_curr[:5]].to_dict()
    )


def test_holdout_labels_do_not_leak_into_scores(spark, data_dir, few_trees, tmp_path):
    before = tree_models.encoded_only_model_scores(
        spark, data_dir, settings_dir=few_trees
    )
    holdout_ids = pa.array(
        row.sk_id_curr for row in before.where("split IN ('dev', 'test')").collect()
    )

    def flip_labels(name, table):
        if name != "application_train":
            return table
        flipped_labels = pc.bit_wise_xor(
            table["target"], pc.is_in(table["sk_id_curr"], holdout_ids).cast(pa.int32())
        )
        return table.set_column(
            table.column_names.index("target"), "target", flipped_labels
        )

    after = tree_models.encoded_only_model_scores(
        spark, copy_data(data_dir, tmp_path, flip_labels), settings_dir=few_trees
    )
    assert rows(after.drop("target")) == rows(before.drop("target")) and rows(
        after
    ) != rows(before)
