from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.ordering import head_and_tail, with_positions, with_row_number
from riskloom.operators.sampling import (
    holdout_flag,
    assign_nested_subsets,
    oversample_positives,
    assign_random_splits,
    assign_stratified_fold,
    assign_train_dev_test,
)
from riskloom.plans import splits
from riskloom.sources.tables import read_labelled, read_stored
from tests.support import NAN, simulate_executor_loss, rows


def collect_assignments(df, expression):
    return dict(df.select("id", expression).collect())


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (1, 0, 0)),
        (2, (1, 1, 0)),
        (11, (3, 2, 6)),
        (15, (3, 3, 9)),
        (300_001, (60_001, 60_000, 180_000)),
    ],
)
def test_splits_have_exact_sizes(spark, n_rows, sizes):
    df = spark.range(n_rows)
    counts = Counter(
        dict(df.groupBy(assign_train_dev_test(df, "id")).count().collect())
    )
    assert (counts["test"], counts["dev"], counts["train"]) == sizes


def test_split_depends_only_on_seed_and_keys(spark):
    df = spark.range(2000)
    shuffled_df = df.orderBy(F.rand(1)).repartition(7)
    assignments = collect_assignments(df, assign_train_dev_test(df, "id"))
    assert (
        collect_assignments(shuffled_df, assign_train_dev_test(shuffled_df, "id"))
        == assignments
    )
    assert (
        collect_assignments(df, assign_train_dev_test(df, "id", seed=43)) != assignments
    )
    assert (
        abs(
            np.mean([key for key, split in assignments.items() if split == "test"])
            - 1000
        )
        < 100
    )


def test_split_boundaries_are_exact_when_draws_differ_only_in_low_bits(spark):
    df = spark.range(-50, 50)
    assignments = collect_assignments(
        df, assign_random_splits(df, F.col("id"), lambda n: [0, 33, 34, 77, n])
    )
    assert [assignments[key] for key in range(-50, 50)] == [1] * 33 + [2] + [3] * 43 + [
        4
    ] * 23


def test_holdout_rounds_up_without_float_error_and_keeps_duplicate_keys_together(spark):
    df = spark.range(100)
    assert df.where(holdout_flag(df, "id", 0.07)).count() == 7
    duplicated_df = df.union(df).union(df)
    assert (
        duplicated_df.select("id", holdout_flag(duplicated_df, "id", 0.105))
        .distinct()
        .count()
        == 100
    )


@pytest.mark.parametrize("n_positive", [3, 83])
def test_stratified_fold_sizes_are_balanced_per_label(spark, n_positive):
    df = spark.range(1004).withColumn("y", (F.col("id") < n_positive).cast("int"))
    counts = Counter(
        map(tuple, df.select("y", assign_stratified_fold(df, "id", "y")).collect())
    )
    for label, total in ((0, 1004 - n_positive), (1, n_positive)):
        sizes = [counts[label, fold] for fold in range(1, 6)]
        assert sum(sizes) == total and max(sizes) - min(sizes) <= 1


def test_nested_subset_sizes_round_down(spark):
    df = spark.range(47)
    assert Counter(
        collect_assignments(df, assign_nested_subsets(df, "id", [50, 10])).values()
    ) == {10: 4, 50: 19, None: 24}


def test_oversampling_is_deterministic_with_exact_size_and_multinomial_variance(spark):
    df = spark.range(6000).withColumn("y", (F.col("id") % 12 == 0).cast("int"))
    balanced_rows = rows(oversample_positives(df, "id", "y"))
    assert rows(oversample_positives(df.repartition(5), "id", "y")) == balanced_rows
    assert (
        len({(key, copy_index) for key, _, copy_index in balanced_rows})
        == len(balanced_rows)
        == 11_000
    )
    copy_counts = list(
        Counter(key for key, label, _ in balanced_rows if label == 1).values()
    )
    assert (len(copy_counts), sum(copy_counts)) == (500, 5500)
    assert 8 < np.var(copy_counts) < 12


@pytest.mark.parametrize(
    ("labels", "ratio", "size"),
    [([0, 0], 1, 2), ([1, 1, 0], 1, 3), ([1] + [0] * 8, 0.5, 12)],
)
def test_oversampling_adds_only_rows_needed_for_target_ratio(
    table, labels, ratio, size
):
    assert (
        oversample_positives(
            table("id long, y int", *enumerate(labels)), "id", "y", ratio
        ).count()
        == size
    )


def test_row_numbers_are_consecutive_across_partitions_with_skewed_sort_key(spark):
    df = spark.range(0, 3000, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, 7, id % 50) AS a", "-id AS b"
    )
    numbered_df = with_row_number(df, ["a", "b"], "number")
    assert [row_number for *_, row_number in rows(numbered_df)] == list(range(1, 3001))
    simulate_executor_loss(spark)
    assert [row_number for *_, row_number in rows(numbered_df)] == list(range(1, 3001))


def test_positions_restart_per_group_including_null_group(table):
    counts = [
        (group, value, value % 4 + 1)
        for group in (None, "a", "b")
        for value in range(200)
    ]
    positions_df = with_positions(table("g string, v int, n long", *counts), ["g"], "v")
    offsets = np.cumsum([0] + [value % 4 + 1 for value in range(200)])
    assert rows(positions_df.select("g", "v", "n_before", "n_total")) == [
        (g, v, offsets[v], 500) for g, v, _ in counts
    ]


def test_head_and_tail_does_not_duplicate_overlapping_rows(table):
    df = table("id int, x double", (1, NAN), (2, 5.0), (3, 5.0), (4, None))
    assert rows(head_and_tail(df, "id", "x", 3, 2)) == [
        (1, 3, None, True, True),
        (2, 1, 5.0, True, False),
        (3, 2, 5.0, True, False),
        (4, 4, None, False, True),
    ]


def test_saved_split_is_consistent_across_jobs_and_replaced_on_rerun(
    spark, data_dir, tmp_path
):
    splits.split_and_save_applications(spark, data_dir, str(tmp_path), seed=1)
    assignments = splits.split_and_save_applications(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    labelled_df = read_labelled(spark, data_dir)
    assert len(assignments) == labelled_df.count()
    assert (
        spark.read.parquet(f"{tmp_path}/splits/v2/split=dev").columns
        == labelled_df.columns
    )

    class_balance = splits.class_balance(spark, data_dir).toPandas().set_index("split")
    for split, group in [("all", assignments), *assignments.groupby("split")]:
        n_positive = group.target.sum()
        n_negative = (group.target == 0).sum()
        expected = [
            len(group),
            n_positive,
            n_negative,
            n_negative - n_positive,
            group.target.mean(),
        ]
        assert list(class_balance.loc[split]) == pytest.approx(expected)

    holdout = splits.holdout_split(spark, data_dir).where("held_out").toPandas()
    assert set(holdout.sk_id_curr) == set(
        assignments.sk_id_curr[assignments.split == "test"]
    )


def test_compare_splits_uses_shared_histogram_bins(spark, damaged_data_dir):
    applicants = splits.read_labelled_with_split(spark, damaged_data_dir).toPandas()
    report = splits.compare_splits(spark, damaged_data_dir).toPandas()
    assert set(report.column_name) == set(splits.COMPARED_COLUMNS)
    for column, histogram in report.sort_values("bin").groupby("column_name"):
        values = applicants[column].dropna()
        bins = np.minimum(
            np.floor(30 * (values - values.min()) / (values.max() - values.min())), 29
        ).astype(int)
        assert list(histogram.bin_start) == pytest.approx(
            np.linspace(values.min(), values.max(), 31)[:-1]
        )
        assert list(histogram.n_all) == list(np.bincount(bins, minlength=30))
        for split in splits.LABELLED_SPLITS:
            assert list(histogram[f"n_{split}"]) == list(
                np.bincount(bins[applicants.split == split], minlength=30)
            )


def test_oversampled_table_has_all_columns_and_one_row_per_copy(
    spark, small_data_dir, tmp_path
):
    copy_counts = splits.oversample_defaults(
        spark, small_data_dir, str(tmp_path)
    ).toPandas()
    balanced_df = read_stored(spark, tmp_path, "balanced")
    assert balanced_df.columns == [
        *read_labelled(spark, small_data_dir).columns,
        "copy",
    ]
    assert (
        balanced_df.count()
        == copy_counts.copies.sum()
        == 2 * (copy_counts.target == 0).sum()
    )
    assert set(
        splits.stratified_folds(spark, small_data_dir).toPandas().sk_id_curr
    ) == set(copy_counts.sk_id_curr)
