"""Shared storage for intermediate results, so that jobs tolerate executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_job_folder(
    spark: SparkSession, name: str, output_dir: str | None = None
) -> str:
    """Return a job's output directory: ``output_dir`` if given, otherwise a unique path in shared storage."""
    if output_dir is not None:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def release_shuffles(materialized_df: DataFrame) -> None:
    """Delete a materialized result's shuffle files, which otherwise stay on disk until the next garbage collection."""
    materialized_df.rdd.cleanShuffleDependencies(blocking=True)


def checkpoint_and_release_shuffles(frame: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame and delete its shuffle files, leaving only the checkpoint on disk."""
    checkpointed_df = checkpoint(frame)
    release_shuffles(frame)
    return checkpointed_df


@contextmanager
def temporary_checkpoint(frame: DataFrame, cached: bool = True) -> Iterator[DataFrame]:
    """Yield the result of ``checkpoint_and_release_shuffles`` and delete its checkpoint directory on exit."""
    spark = frame.sparkSession
    checkpointed_df = checkpoint_and_release_shuffles(frame)
    checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df.persist() if cached else checkpointed_df
    finally:
        checkpointed_df.unpersist()
        checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            checkpoint_path, True
        )


def materialize_as_parquet(frame: DataFrame, name: str) -> DataFrame:
    """Truncate lineage by writing ``frame`` to Parquet and reading it back, giving Spark accurate size statistics.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. With iterative self-joins the
    estimate becomes such a large integer that query planning soon takes longer than execution.
    """
    path = resolve_job_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
