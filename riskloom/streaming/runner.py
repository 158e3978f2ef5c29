"""Helpers for reading file streams and running checkpointed streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.sources.schemas import SCHEMAS

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files recursively from ``source_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(source_dir)


def run_stream(
    writer: DataStreamWriter, output_dir: str, poll_seconds: int | None
) -> None:
    """Process all data that arrived since the last run and stop, or keep polling if ``poll_seconds`` is set."""
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
