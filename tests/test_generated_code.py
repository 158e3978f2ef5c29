"""Test that application preprocessing keeps generated methods JIT-compilable and restores the session config."""

import pytest

from riskloom import session
from riskloom.models.classifiers import BoostedTrees
from riskloom.plans import scoring
from riskloom.plans.tree_models import fit_on_baseline_features
from tests.support import rows

LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_baseline_fit_and_scoring_apply_method_limit_without_changing_scores(
    spark, tmp_path, monkeypatch
):
    observed_limits = []

    def record_limit(func):
        def wrapper(*args):
            observed_limits.append(spark.conf.get(LIMIT, None))
            return func(*args)

        return wrapper

    monkeypatch.setattr(BoostedTrees, "fit", record_limit(BoostedTrees.fit))
    monkeypatch.setattr(scoring, "write_table", record_limit(scoring.write_table))
    feature_exprs = [f"id % {modulus} / 3 AS x{modulus}" for modulus in range(2, 62)]
    wide_df = spark.range(200).selectExpr(
        "id AS sk_id_curr", "'train' AS split", "int(id % 2) AS target", *feature_exprs
    )
    scores_df = scoring.score_applicants(
        fit_on_baseline_features(BoostedTrees(trees=1), wide_df), wide_df
    )
    published_df = scoring.publish_scores(scores_df, str(tmp_path))
    assert observed_limits == ["8000", "8000"] and spark.conf.get(LIMIT, None) is None
    assert rows(published_df) == rows(scores_df)


def test_method_limit_is_unset_when_outermost_context_exits_even_on_error(spark):
    with pytest.raises(ValueError, match="stopped"), session.compilable_code(spark):
        with session.compilable_code(spark):
            pass
        assert spark.conf.get(LIMIT) == "8000"
        raise ValueError("stopped")
    assert spark.conf.get(LIMIT, None) is None


def test_user_configured_method_limit_is_preserved(spark):
    spark.conf.set(LIMIT, "20000")
    try:
        with session.compilable_code(spark):
            assert spark.conf.get(LIMIT) == "20000"
        assert spark.conf.get(LIMIT) == "20000"
    finally:
        spark.conf.unset(LIMIT)
