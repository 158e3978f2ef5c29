"""Streaming aggregation of monthly reports into status totals and the latest status per bureau loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import job
from riskloom.plans.bureau import aggregate_loan_statuses
from riskloom.sources.schemas import BUREAU_LOAN_ID
from riskloom.sources.versions import KeyedTable
from riskloom.streaming.runner import FILES_PER_BATCH, read_file_stream, run_stream


@job
def stream_loan_status(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert loans updated by new monthly reports into the ``loans`` table.

    Runs the batch aggregation on a stream. State is limited to a few counts and months per loan,
    regardless of the number of reports. There is no watermark because late reports are always accepted.
    """
    loans = KeyedTable(spark, f"{output_dir}/loans", BUREAU_LOAN_ID)
    statuses_df = aggregate_loan_statuses(
        read_file_stream(spark, source_dir, "bureau_balance", files_per_batch)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if loans.has_version(batch_id):
            # A replayed batch must still be computed, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            loans.upsert(batch_df, batch_id)

    run_stream(
        statuses_df.writeStream.outputMode("update").foreachBatch(write_batch),
        output_dir,
        poll_seconds,
    )
    return loans.read()
