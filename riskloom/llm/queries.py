"""Queries that run each corpus operator with production settings on a data directory's full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bloom_language_model import fit_bloom_model
from riskloom.llm.decontamination import flag_contaminated
from riskloom.llm.host_quality import evaluate_documents
from riskloom.llm.language_id import fit_language_models
from riskloom.llm.line_dedup import line_dedup_report
from riskloom.llm.mixing import plan_mix, cyclic_weights
from riskloom.llm.near_duplicates import find_duplicate_classes
from riskloom.llm.secret_scan import PATTERNS, find_secrets
from riskloom.llm.unigram_baseline import with_unigram_scores
from riskloom.operators.spread import N_ROWS

SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id`` and ``text``) that must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return find_duplicate_classes(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item and report the best match."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", _is_held_out(4, 2), "text", "lang"
    )
    return (
        fit_language_models(docs.filter(~F.col("held_out")))
        .predict(docs.drop("lang"))
        .drop("text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with n-gram and unigram models, excluding the 10% marked ``held_out`` from training."""
    docs = read_documents(spark, data_dir).select("doc_id", _is_held_out(10, 0), "text")
    train_docs = docs.filter(~F.col("held_out"))
    scored = with_unigram_scores(fit_bloom_model(train_docs).score(docs), train_docs)
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        perplexity,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, including repeats, for a mix the size of the corpus."""
    plan = plan_mix(read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    rows = plan.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col(N_ROWS))))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return rows.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with later occurrences of repeated line runs removed."""
    return line_dedup_report(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's text and source quality. ``base_failed`` flags short or repetitive documents."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.array(F.lit("too_short"), F.lit("repeated_words"))
    )
    return evaluate_documents(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "host", "host_failure_rate", "host_rejected"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""
    pattern_kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return F.concat_ws(
            ":", F.substring_index(span["kind"], "_", 1), span["start"], span["end"]
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.transform(spans, format_span), ",")

    return find_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of a document's id assigns it to ``fold``. Null ids belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
