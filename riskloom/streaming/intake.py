"""Streaming ingestion of raw CSV lines into an up-to-date applicants table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import job
from riskloom.operators.joins import deduplicate_by_version
from riskloom.plans.ingestion import (
    select_rejected_lines,
    select_valid_applications,
    validate_application_lines,
)
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.versions import KeyedTable, VersionLog
from riskloom.streaming.runner import FILES_PER_BATCH, read_file_stream, run_stream


@job
def stream_application_intake(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each applicant's latest valid line into ``applicants`` and append invalid lines to ``quarantine``.

    The row with the highest ``line_id`` is kept regardless of arrival order. The table enforces this, so the
    stream is stateless. Writes are idempotent: a batch replayed after a restart skips versions already stored.
    """
    applicants = KeyedTable(
        spark, f"{output_dir}/applicants", APPLICANT_ID, newest_by="line_id"
    )
    quarantine = VersionLog(spark, f"{output_dir}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_application_lines(batch_df).persist()
        try:
            quarantine.append(select_rejected_lines(validated_df), batch_id)
            applicants.upsert(
                deduplicate_by_version(
                    select_valid_applications(validated_df), [APPLICANT_ID], "line_id"
                ),
                batch_id,
            )
        finally:
            validated_df.unpersist()

    lines_df = read_file_stream(
        spark, source_dir, "application_csv_lines", files_per_batch
    )
    run_stream(lines_df.writeStream.foreachBatch(write_batch), output_dir, poll_seconds)
    current_df = applicants.read()
    return current_df.select(
        APPLICANT_ID, *(name for name in current_df.columns if name != APPLICANT_ID)
    )
