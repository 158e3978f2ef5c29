import pytest
from pyspark.sql import functions as F

from riskloom.operators.checks import DataQualityError
from riskloom.operators.feature_tables import to_long
from riskloom.operators.rollup import packed_rollup, rollup, two_level_rollup
from riskloom.plans import bureau
from riskloom.plans.bureau import aggregate_loan_statuses
from tests.support import NAN, rows


def test_rollup_ignores_missing_values_and_null_keys(table):
    df = table(
        "id int, x double",
        (1, 10.0),
        (1, None),
        (1, NAN),
        (1, 30.0),
        (2, None),
        (None, 5.0),
    )
    result_df = rollup(df, "id", "p_")
    assert result_df.columns == ["id", "p_x_mean", "p_x_sum", "p_x_min", "p_x_max"]
    assert rows(result_df) == [(1, 20, 40, 10, 30), (2, None, 0, None, None)]


def test_level_counts_are_zero_filled_and_include_levels_from_null_key_rows(table):
    result_df = rollup(
        table("id int, c string", (1, "a"), (1, "a"), (1, "b"), (2, None), (None, "z")),
        "id",
    )
    assert result_df.columns == ["id", "count_c_a", "count_c_b", "count_c_z"]
    assert rows(result_df) == [(1, 2, 1, 0), (2, 0, 0, 0)]


def test_rollup_accepts_custom_statistics_names_and_levels(table):
    df = table(
        "id int, `a.b` long, other int, c string",
        (1, 2**62, 0, "x"),
        (1, 2**62, 0, "y"),
    )
    result_df = rollup(
        df,
        "id",
        exclude=["other"],
        levels={"c": ["y", "new"]},
        statistics=["sum"],
        name_pattern="{statistic}_{column}",
    )
    assert result_df.columns == ["id", "sum_a_b", "count_c_y", "count_c_new"]
    assert rows(result_df) == [(1, 2.0**63, 1, 0)]


def test_two_level_rollup_weights_loans_equally(table):
    payments = [
        (1, 1, 10, "a"),
        (1, 1, 30, "a"),
        (1, 2, 50, "a"),
        (1, 3, None, None),
        (2, 2, 7, "b"),
    ]
    result_df = two_level_rollup(
        table("id int, loan int, x int, c string", *payments), "id", "loan"
    )
    first, second = result_df.orderBy("id").collect()
    assert (first.x_mean_mean, first.x_max_min) == (35, 30)
    assert (first.x_sum_mean, first.x_sum_min, first.x_sum_sum) == (30, 0, 90)
    assert (first.count_count_c_a, first.count_count_c_b) == (3, 0)
    assert (second.x_max_max, second.count_count_c_b) == (7, 1)


def test_two_level_rollup_aggregates_all_rows_of_skewed_key(spark):
    ids_df = spark.range(0, 90_000, numPartitions=6)
    df = ids_df.selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", "id % 9000 AS loan", "id AS x"
    )
    hot_key_row = two_level_rollup(df, "key", "loan").filter(F.col("key") == -1).first()
    assert hot_key_row.x_sum_sum == sum(range(0, 90_000, 3))
    assert hot_key_row.x_mean_mean == pytest.approx(hot_key_row.x_sum_sum / 30_000)


def test_loan_status_uses_only_latest_month(table):
    reports = [
        (1, -2, "0"),
        (1, -1, "4"),
        (2, -1, "5"),
        (2, 0, "1"),
        (3, -5, "2"),
        (4, 0, "c"),
        (4, 0, None),
    ]
    loans_df = aggregate_loan_statuses(
        table("sk_id_bureau long, months_balance long, status string", *reports)
    )
    names = ["month_count", "age_of_latest_bureau_loan_status"]
    names += ["latest_in_arrears", "latest_in_default", "total_status_c"]
    assert rows(
        loans_df.select("sk_id_bureau", *(f"bureau_balance_{name}" for name in names))
    ) == [
        (1, 2, 1, 1, 1, 0),
        (2, 2, 0, 0, 0, 0),
        (3, 1, 5, 1, 0, 0),
        (4, 2, 0, 0, 0, 0),
    ]


def test_reports_tied_for_latest_month_set_multiple_status_flags(table):
    loans_df = aggregate_loan_statuses(
        table(
            "sk_id_bureau long, months_balance long, status string",
            (1, 0, "C"),
            (1, 0, "3"),
        )
    )
    (loan,) = loans_df.collect()
    assert (
        loan.bureau_balance_latest_status_c,
        loan.bureau_balance_latest_status_3,
    ) == (1, 1)
    assert (
        loan.bureau_balance_latest_in_arrears,
        loan.bureau_balance_latest_in_default,
    ) == (1, 0)


def test_packed_rollup_counts_all_levels_of_skewed_high_cardinality_column(spark):
    df = spark.range(37_500).selectExpr(
        "id % 7 AS key", "string(IF(id % 3 = 0, 0, id)) AS c"
    )
    counts_df = to_long(packed_rollup(df, "key"))
    assert counts_df.count() == 7 * 25_001
    assert rows(counts_df.filter("value > 0")) == rows(
        df.groupBy("key", F.concat(F.lit("count_c_"), "c")).count()
    )


def test_bureau_features_raises_when_applicants_are_missing_from_output(
    spark, small_data_dir, monkeypatch
):
    features_df = bureau.read_bureau_features(spark, small_data_dir)
    monkeypatch.setattr(
        bureau,
        "read_bureau_features",
        lambda *_: features_df.filter("sk_id_curr % 50 != 3"),
    )
    with pytest.raises(DataQualityError, match="lost applicants"):
        bureau.bureau_features(spark, small_data_dir)


def test_sums_and_means_are_deterministic_across_row_orders(spark):
    payments_df = spark.range(4000).selectExpr(
        "id % 20 AS owner", "id % 140 AS loan", "hash(id) % 10000000 / 100 AS paid"
    )
    input_dfs = [
        payments_df,
        payments_df.orderBy(F.rand(1)).repartition(3),
        payments_df.orderBy("paid").coalesce(1),
    ]
    baseline, *reordered_results = [
        (
            rows(rollup(df, "owner", steady=True)),
            rows(two_level_rollup(df, "owner", "loan", steady=True)),
        )
        for df in input_dfs
    ]
    assert reordered_results == [baseline, baseline]


def test_sums_preserve_extreme_and_infinite_values(table):
    values = [1e-300, -0.1, 1e308, float("inf"), float("-inf")]
    result_df = rollup(
        table("id int, x double", *enumerate(values), (3, 1.5)), "id", steady=True
    )
    assert rows(result_df.select("id", "x_sum")) == list(enumerate(values))
