"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the full output of the previous one. Its result is written as Parquet to shared storage and read
back, so losing an executor recomputes at most part of one stage. See ``riskloom.llm`` for each stage's edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.host_quality import drop_rejected
from riskloom.llm.line_dedup import delete_repeated_runs
from riskloom.llm.mixing import mix_sources, cyclic_weights
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.queries import SOURCE_WEIGHTS, read_benchmark, read_documents
from riskloom.sources.tables import write_table
from riskloom.workspace import resolve_job_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source."""
    return drop_rejected(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first copy of each repeated run of lines, recompute ``n_chars`` and drop emptied documents."""
    return delete_repeated_runs(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of repeated rows, exact duplicates and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or edited benchmark item from ``sf_dir``; null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each non-blank document up to three times, numbered in ``copy``."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's table under its name in ``output_dir``."""
    job_dir = resolve_job_folder(spark, "corpus_pipeline", output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), job_dir, name)
    return docs
