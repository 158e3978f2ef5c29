"""Score new applications as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import job
from riskloom.models.learner import PROBABILITY_COL
from riskloom.sources.artifacts import read_model
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.streaming.runner import FILES_PER_BATCH, read_file_stream, run_stream


@job
def stream_application_scoring(
    spark: SparkSession,
    source_dir: str,
    model_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each new application's probability of default to the ``scores`` table, exactly once.

    ``model_dir`` is the output directory of any job whose saved model accepts raw applications, such as
    ``logistic_regression_scores`` or ``baseline_model_scores``. The model is not retrained on the stream.
    """
    applications_df = read_file_stream(
        spark, source_dir, "application_test", files_per_batch
    )
    scores_df = (
        read_model(spark, model_dir)
        .transform(applications_df)
        .select(APPLICANT_ID, PROBABILITY_COL)
    )
    path = f"{output_dir}/scores"
    run_stream(
        scores_df.writeStream.format("parquet").option("path", path),
        output_dir,
        poll_seconds,
    )
    return spark.read.schema(scores_df.schema).parquet(path)
