from collections import Counter

import pyarrow.parquet as pq
import pytest

from riskloom.operators.feature_tables import to_long
from riskloom.plans.bureau_sql import LOAN_STATUSES
from riskloom.plans.history_sql import CREDIT_CARD_FEATURES
from riskloom.plans.ingestion_sql import VALID_APPLICATION_LINES
from riskloom.plans.tree_models import logistic_regression_scores
from riskloom.sources.tables import read_table
from riskloom.streaming.intake import stream_application_intake
from riskloom.streaming.loan_status import stream_loan_status
from riskloom.streaming.refresh import IncrementalRollup, refresh_card_features
from riskloom.streaming.scoring import stream_application_scoring
from tests.support import assert_matches_sql, rows


def write_source_files(data_dir, table_name, source_dir, shard_ids):
    """Split a table into four shards and write each requested shard to its own Parquet file."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    source_dir.mkdir(exist_ok=True)
    for shard_id in shard_ids:
        pq.write_table(
            table.take(list(range(shard_id, table.num_rows, 4))),
            source_dir / f"{shard_id}.parquet",
        )
    return str(source_dir)


def test_streaming_scores_applications_exactly_once_and_matches_batch(
    spark, small_data_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "out")
    batch_df = (
        logistic_regression_scores(spark, small_data_dir, model_dir)
        .filter("target IS NULL")
        .drop("target")
    )
    for shard_ids in ([0, 1], [2, 3], []):
        source_dir = write_source_files(
            small_data_dir, "application_test", tmp_path / "in", shard_ids
        )
        streamed_df = stream_application_scoring(
            spark, source_dir, model_dir, output_dir, files_per_batch=1
        )
    assert rows(streamed_df) == rows(batch_df)


def test_incremental_rollup_stores_high_cardinality_counts_sparsely(
    spark, table, tmp_path
):
    schema = "id int, loan int, x double, status string"
    rollup = IncrementalRollup(spark, str(tmp_path), "id", "loan")
    first_batch = [(i % 3, 1, 1.0, f"s{i}") for i in range(3000)] + [
        (0, 2, 1.0, "hot")
    ] * 1500
    second_batch = [
        (0, 2, 1.0, "hot"),
        (7, 3, None, "new"),
        (8, 4, 1.0, None),
        (1, None, 1.0, "hot"),
        (None, 1, 1.0, "hot"),
    ]
    for batch_id, batch_rows in enumerate((first_batch, second_batch), 1):
        rollup.merge(table(schema, *batch_rows), batch_id)

    valid_pairs = [
        (key, status)
        for key, loan, _, status in first_batch + second_batch
        if None not in (key, loan, status)
    ]
    counts_df = (
        to_long(rollup.read_packed())
        .filter("startswith(feature, 'count_count_')")
        .drop("last_delivery")
    )
    assert rows(counts_df.filter("value != 0")) == sorted(
        (key, f"count_count_status_{status}", n)
        for (key, status), n in Counter(valid_pairs).items()
    )
    assert counts_df.filter("value IS NOT NULL").count() == 5 * 3002
    assert rollup.counts.read([2]).count() == len(set(valid_pairs))


def test_refresh_card_features_handles_empty_first_batch(
    spark, damaged_data_dir, tmp_path
):
    cards_df = read_table(spark, damaged_data_dir, "credit_card_balance")
    for batch_id, condition in enumerate(
        ["false", "months_balance < -12", "months_balance >= -12"]
    ):
        cards_df.filter(condition).write.parquet(str(tmp_path / f"in{batch_id}"))
        result_df = refresh_card_features(
            spark, str(tmp_path / f"in{batch_id}"), str(tmp_path / "out"), batch_id
        )
    assert_matches_sql(
        result_df.drop("refreshed"), CREDIT_CARD_FEATURES, damaged_data_dir
    )
    updated_keys_df = (
        cards_df.filter("months_balance >= -12")
        .select("sk_id_curr")
        .dropna()
        .distinct()
    )
    assert rows(result_df.filter("refreshed").select("sk_id_curr").distinct()) == rows(
        updated_keys_df
    )
