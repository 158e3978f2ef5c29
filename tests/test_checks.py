import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from riskloom.operators.checks import (
    DataQualityError,
    enforce_checks,
    assert_unique_key,
    key_coverage,
    check_key_uniqueness,
    lost_keys,
    count_rows_per_key,
)
from riskloom.plans import dataset, quality
from tests.support import copy_data, rows


def test_null_or_duplicate_key_fails_uniqueness_check(table):
    assert rows(
        check_key_uniqueness(table("a int, b int", (1, 1), (1, 2)), ["a", "b"])
    ) == [(2, 0, 2, 0, True)]
    report = check_key_uniqueness(
        table("a int, b int", (1, 1), (1, 1), (1, None), (1, None), (2, 1)), ["a", "b"]
    )
    assert rows(enforce_checks(report, "bad keys", strict=False)) == [
        (5, 2, 2, 1, False)
    ]
    with pytest.raises(DataQualityError, match="bad keys: n_rows=5"):
        enforce_checks(report, "bad keys")


@pytest.mark.parametrize(
    ("keys", "named"), [([1, 7, 7], "id 7"), ([1, None], "id null")]
)
def test_assert_unique_key_fails_job_on_duplicate_or_null_key(table, keys, named):
    assert rows(assert_unique_key(table("id int", (1,), (2,)), "id", "The table")) == [
        (1,),
        (2,),
    ]
    with pytest.raises(
        SparkRuntimeException, match=f"The table needs exactly one row for {named}"
    ):
        assert_unique_key(table("id int", *zip(keys)), "id", "The table").count()


def test_key_coverage_counts_orphan_rows_and_childless_parents(table):
    parents = table("id int", (1,), (2,), (None,))
    children = {
        "loans": table("id int", (1,), (9,), (9,), (None,)),
        "cards": table("id int"),
    }
    key_counts = count_rows_per_key(parents, children, "id")
    assert rows(key_coverage(key_counts)) == [
        ("cards", 0, 0, 0, 2, True),
        ("loans", 2, 1, 3, 1, False),
    ]
    assert rows(lost_keys(key_counts)) == [("loans", None, 1), ("loans", 9, 2)]


@pytest.mark.parametrize(
    ("check", "offender"),
    [
        (quality.check_unique_keys, "bureau_balance"),
        (quality.check_key_coverage, "bureau"),
        (quality.check_category_nulls, "name_"),
        (quality.check_loan_owners, "installments_payments"),
    ],
)
def test_strict_checks_report_failing_table_or_column(spark, data_dir, check, offender):
    with pytest.raises(DataQualityError, match=offender):
        check(spark, data_dir, strict=True)


def test_modeling_dataset_rejects_duplicate_applicant(spark, small_data_dir, tmp_path):
    def duplicate_first_row(name, table):
        return (
            pa.concat_tables([table, table.slice(0, 1)])
            if name == "application_test"
            else table
        )

    with pytest.raises(Exception, match="The feature table needs exactly one row"):
        dataset.modeling_dataset(
            spark, copy_data(small_data_dir, tmp_path, duplicate_first_row)
        )


def test_modeling_dataset_rejects_source_with_missing_column(
    spark, small_data_dir, tmp_path
):
    def drop_debt_column(name, table):
        return table.drop_columns("amt_credit_debt") if name == "bureau" else table

    with pytest.raises(DataQualityError, match="amt_credit_debt"):
        dataset.modeling_dataset(
            spark, copy_data(small_data_dir, tmp_path, drop_debt_column)
        )
