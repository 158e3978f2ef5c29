from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.cli import available_jobs, build_parser, main
from riskloom.operators.feature_tables import feature_names
from riskloom.operators.small_tables import broadcast_if_small
from riskloom.plans import applications, dataset, history
from riskloom.plans.history_sql import POS_CASH_FEATURES
from riskloom.sources.artifacts import write_feature_list
from riskloom.sources.tables import read_stored, write_table
from riskloom.workspace import checkpoint, resolve_job_folder, get_shared_folder
from tests.support import assert_matches_sql, rows


def test_write_table_replaces_only_on_success_and_retains_old_files(spark, tmp_path):
    write_table(spark.range(2), tmp_path, "ids")
    initial_files = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="stopped by the test"):
        write_table(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('stopped by the test')) id"
            ),
            tmp_path,
            "ids",
        )
    assert rows(read_stored(spark, tmp_path, "ids")) == [(0,), (1,)]
    write_table(spark.range(5, 6), tmp_path, "ids")
    assert rows(read_stored(spark, tmp_path, "ids")) == [(5,)]
    assert initial_files < set(tmp_path.rglob("*"))


def test_read_stored_raises_without_committed_version(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "ids" / "v1"))
    with pytest.raises(FileNotFoundError, match="No run has finished"):
        read_stored(spark, tmp_path, "ids", "id long")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_job_folder(spark, "job").startswith(
        checkpoint_dir
    ) and resolve_job_folder(spark, "job") != resolve_job_folder(spark, "job")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
        and checkpointed_df.count() == 3
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_broadcast_if_small_respects_row_threshold(spark):
    summary_df = spark.range(10)
    assert broadcast_if_small(summary_df, max_rows=9) is summary_df
    assert rows(broadcast_if_small(summary_df, max_rows=10)) == rows(summary_df)


def test_feature_jobs_write_wide_tables(spark, damaged_data_dir, tmp_path):
    long_df = history.pos_cash_features(spark, damaged_data_dir, str(tmp_path))
    assert_matches_sql(long_df, POS_CASH_FEATURES, damaged_data_dir)
    wide_df = read_stored(spark, tmp_path, "features")
    assert wide_df.count() * (len(wide_df.columns) - 1) == long_df.count()

    applications.encode_applications_jointly(spark, damaged_data_dir, str(tmp_path))
    assert (
        read_stored(spark, tmp_path, "labelled").schema
        == read_stored(spark, tmp_path, "unlabelled").schema
    )

    positions_df = applications.encode_with_training_levels(
        spark, damaged_data_dir, str(tmp_path)
    )
    stored_df = read_stored(spark, tmp_path, "features")
    flags_df = stored_df.select("sk_id_curr", "organization_type")
    expected_df = positions_df.filter("column_name = 'organization_type'").select(
        "sk_id_curr", "flag_index", "n_flags"
    )
    assert [(key, flags.index(1), len(flags)) for key, flags in rows(flags_df)] == rows(
        expected_df
    )


def test_dense_input_uses_saved_feature_list(spark, small_data_dir, tmp_path):
    selected_features = [
        "previous_amt_credit_sum",
        "name_contract_type_Term loans",
        "amt_credit",
    ]
    write_feature_list(spark, selected_features, str(tmp_path))
    dataset.dense_network_input(
        spark, small_data_dir, str(tmp_path), features_dir=str(tmp_path)
    )
    assert (
        feature_names(read_stored(spark, tmp_path, "dense_input")) == selected_features
    )


def test_every_job_has_cli_command_with_help(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in available_jobs())
    for name in available_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--result" in capsys.readouterr().out


def test_cli_passes_typed_options_and_writes_result(spark, small_data_dir, tmp_path):
    main(
        [
            "stratified_folds",
            "--data-dir",
            small_data_dir,
            "--folds",
            "3",
            "--result",
            str(tmp_path / "folds"),
        ]
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "folds")).select("fold").distinct()
    ) == [(1,), (2,), (3,)]
