"""Tests that model fits release their scratch disk space and that large fits run sequentially."""

import itertools
import time
from pathlib import Path

import pytest

from riskloom.concurrency import max_concurrent_jobs
from riskloom.models.classifiers import BoostedTrees
from riskloom.operators.feature_tables import pack_features
from riskloom.workspace import (
    checkpoint,
    checkpoint_and_release_shuffles,
    get_shared_folder,
)


@pytest.fixture(scope="module")
def packed(spark):
    return checkpoint(
        pack_features(
            spark.range(400).selectExpr("id", "int(id % 2) AS y", "id % 7 AS x"),
            ["id", "y"],
        )
    )


def list_scratch_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    shuffle_files = {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }
    return shuffle_files, set(Path(get_shared_folder(spark)).glob("*/rdd-*"))


@pytest.mark.parametrize("learner", [BoostedTrees(trees=1)])
def test_fit_deletes_only_its_own_checkpoint(spark, packed, learner):
    _, checkpoints_before = list_scratch_files(spark)
    with learner.training_set(packed, "y", ["id"]) as training_data:
        model, (_, checkpoints_during) = learner.train(
            training_data
        ), list_scratch_files(spark)
    assert (
        len(checkpoints_during - checkpoints_before) == 1
        and list_scratch_files(spark)[1] <= checkpoints_before
    )
    assert len(model.transform(packed).collect()) == 400


def test_checkpoint_and_release_shuffles_leaves_no_new_shuffle_files(spark, packed):
    (shuffle_files_before, _), repartitioned_df = list_scratch_files(
        spark
    ), packed.repartition(3, "id")
    checkpointed_df = checkpoint_and_release_shuffles(repartitioned_df)
    assert (
        list_scratch_files(spark)[0] <= shuffle_files_before
        and len(checkpointed_df.collect()) == 400
    )


def test_jobs_that_saturate_cluster_run_sequentially(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        max_concurrent_jobs(spark, n_partitions, 2)
        for n_partitions in (1, cores, 2 * cores, 100 * cores)
    ] == [2, 2, 1, 1]


def timed(func, spans):
    def wrapper(*args):
        start_time = time.perf_counter()
        time.sleep(0.2)
        result = func(*args)
        spans.append((start_time, time.perf_counter()))
        return result

    return wrapper


def spans_are_disjoint(spans):
    return all(
        end <= start for (_, end), (start, _) in itertools.pairwise(sorted(spans))
    )
