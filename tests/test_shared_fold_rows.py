"""Tests for reusing one validated training set across all model fits in a fold."""

import pytest

from riskloom.models.classifiers import BoostedTrees
from riskloom.operators.feature_tables import pack_features

STUMP = BoostedTrees(trees=1, max_leaves=2)


@pytest.mark.parametrize(
    ("label", "value", "message"),
    [("2", "id", "Labels"), ("id % 2", "double('inf')", "Vector")],
)
def test_training_on_shared_data_rejects_invalid_labels_and_features(
    spark, label, value, message
):
    packed_df = pack_features(
        spark.range(100).selectExpr("id", f"int({label}) AS y", f"{value} AS x"),
        ["id", "y"],
    )
    with STUMP.training_set(packed_df, "y", ["id"]) as training_data, STUMP.read_once(
        training_data
    ):
        with pytest.raises(Exception, match=f"{message}.* MUST"):
            STUMP.train(training_data)
