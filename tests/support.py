"""Helpers for comparing tables and building small test datasets."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.schemas import SCHEMAS

NAN = float("nan")

# Non-nullable columns, and tables whose first column is a unique key.
NON_NULL_COLUMNS = {
    "target",
    "months_balance",
    "file_name",
    "line_text",
    "table_name",
    "column_name",
}
KEYED_TABLES = {
    "application_train",
    "application_test",
    "application_csv_lines",
    "bureau",
    "previous_application",
    "column_descriptions",
}

# Synthetic categorical levels that exercise quoting, case sensitivity, whitespace, missing-value markers and sort order.
EDGE_CASE_LEVELS = [
    "",
    " ",
    "nan",
    "NaN",
    "it's",
    'a "b", c',
    "a.b`c",
    "back\\slash",
    "${env:HOME}",
    "x\ny",
    "～",
    "😀",
]


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert left.to_pylist() == right.to_pylist(), field.name


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def copy_data(
    source_dir: str, target_dir: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    """Copy each table to ``target_dir``, applying ``transform(name, table)``, and return the directory path."""
    for name in SCHEMAS:
        pq.write_table(
            transform(name, pq.read_table(f"{source_dir}/{name}.parquet")),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def damage(name: str, table: pa.Table) -> pa.Table:
    """Randomize row order and inject duplicate rows, nulls, NaNs and edge-case categorical levels."""
    rng = np.random.default_rng(len(name))
    indices = rng.permutation(table.num_rows)
    table = table.take(
        indices
        if name in KEYED_TABLES
        else np.concatenate([indices, indices[: len(indices) // 20]])
    )
    columns = {}
    for position, field in enumerate(table.schema):
        values = table[field.name].to_pylist()
        if position and field.name not in NON_NULL_COLUMNS:
            edge_cases = {
                "string": [None, None, *EDGE_CASE_LEVELS],
                "double": [None, NAN],
            }.get(str(field.type), [None])
            values = [
                (
                    edge_cases[rng.integers(len(edge_cases))]
                    if rng.random() < 0.06
                    else value
                )
                for value in values
            ]
        columns[field.name] = pa.array(values, field.type)
    if name == "application_train":
        columns["own_car_age"] = pa.nulls(table.num_rows, pa.float64())
        columns["fondkapremont_mode"] = pa.nulls(table.num_rows, pa.string())
    return pa.table(columns)


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(
            (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :]))
            / 2
        )
    )


def newton_logistic(
    x: np.ndarray, y: np.ndarray, penalty: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit L2-regularized logistic regression using damped Newton steps.

    The intercept is not penalized. Return a function that predicts probabilities.
    """
    design = np.column_stack([x, np.ones(len(x))])
    ridge, weights = np.diag([penalty] * x.shape[1] + [0]), np.zeros(design.shape[1])

    def predict(features: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(features @ weights[:-1] + weights[-1])))

    for _ in range(150):
        p = predict(x)
        weights -= (
            np.linalg.solve(
                design.T * (p * (1 - p)) @ design + ridge,
                design.T @ (p - y) + ridge @ weights,
            )
            / 3
        )
    return predict


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
