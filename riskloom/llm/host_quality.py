"""Document quality rules and host-level filtering based on each host's document failure rate.

Each host's failure rate is shrunk towards the global rate using an empirical Bayes beta prior. This way a small site
is not rejected for two bad pages, while a large spam site is dropped entirely, including pages that pass the rules.
Only built-in Spark expressions are used, and the evaluation never shuffles document text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import (
    WORD_PATTERN,
    document_key,
    let,
    text_or_empty,
    exclude_documents,
    words,
)
from riskloom.operators.spread import N_ROWS, lookup_join
from riskloom.workspace import checkpoint

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}{2,}"
REPEAT_WINDOW = 5

# Bounds on the prior's effective sample size (alpha + beta), in documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for individual documents (as percentages of words or lines) and for a host's smoothed failure rate."""

    min_words: int = 10
    max_repeated_word_percent: int = 20
    max_symbol_percent: int = 25
    max_duplicate_line_percent: int = 50
    max_capitals_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the ``text_statistics`` columns."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeated_word_percent * n_words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * F.col("n_lines"),
            "capitals": 100 * F.col("n_capital_runs")
            > self.max_capitals_percent * n_words,
        }


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules, computed over the full text.

    ``n_lines`` counts lines that contain a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than once in the text.
    """

    def compute_stats(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_capital_runs": F.regexp_count(text, F.lit(UPPERCASE_PATTERN)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: let(
            lines_with_words, lambda lines: compute_stats(tokens, lines)
        ),
    )


def _repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams, skipping the sort in the common case where all n-gram hashes are distinct."""
    starts = F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, index - 1)["words"],
                F.get(sorted_ngrams, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(
                start - F.get(dup_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, n: total + n)

    n_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
        )
    )
    ngrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    return (
        F.when(F.size(tokens) <= REPEAT_WINDOW, 0)
        .when(n_hashes == F.size(tokens) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate ``(alpha, beta)`` of the failure rate prior from per-host ``n_rows`` and ``n_failed``.

    Uses the beta-binomial method of moments (Kleinman, 1973), where overdispersion between hosts determines the prior
    strength. Falls back to the minimum strength with fewer than two hosts or when dispersion cannot be estimated.
    """
    size = F.col(N_ROWS).cast("double")
    failed = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, squared_sizes, squared_failures = host_stats.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    strength = MIN_PRIOR_STRENGTH
    if 1 < n_hosts < n_docs and 0 < mean < 1:
        overdispersion = (squared_failures - n_failed * mean) / (mean * (1 - mean)) - (
            n_hosts - 1
        )
        correlation = overdispersion / (n_docs - squared_sizes / n_docs - (n_hosts - 1))
        strength = max(
            1 / max(correlation, 1 / (MAX_PRIOR_STRENGTH + 1)) - 1, MIN_PRIOR_STRENGTH
        )
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(evaluated_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into document counts, a smoothed failure rate and a rejection flag."""
    n_failed = F.count_if(F.size("failed_rules") > 0)
    host_stats = checkpoint(
        evaluated_docs.groupBy("host").agg(
            F.count("*").alias(N_ROWS), n_failed.alias("n_failed")
        )
    )
    has_host = F.col("host.name").isNotNull()
    alpha, beta = fit_beta_prior(host_stats.filter(has_host))
    smoothed_rate = F.when(
        has_host, (F.col("n_failed") + alpha) / (F.col(N_ROWS) + alpha + beta)
    )
    # Both the smoothed and observed rates must exceed the threshold, so the prior alone never causes a rejection.
    is_rejected = has_host & (
        F.least(smoothed_rate, F.col("n_failed") / F.col(N_ROWS)) > max_failure_rate
    )
    return host_stats.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``failed_rules``, host-level results and ``kept`` for each input row.

    A document is kept if it passes every rule and its host is not rejected. ``host_col`` names a column of host names
    or URLs; case, port and a leading ``www.`` are ignored. Null text is treated as empty and fails as too short.
    Documents without a host are evaluated on their text only. Duplicate rows are counted separately, and empty input
    returns no rows.
    """
    doc_stats = docs.select(
        document_key(host_col).alias("doc"),
        F.struct(_host_name(F.col(host_col)).alias("name")).alias("host"),
        F.inline(F.array(text_statistics(text_or_empty()))),
    )
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.failures().items())
    )
    evaluated_docs = checkpoint(
        doc_stats.withColumn("failed_rules", F.array_compact(failed_rules))
    )
    host_results = evaluate_hosts(evaluated_docs, rules.max_host_failure_rate)
    joined = lookup_join(
        evaluated_docs,
        host_results,
        "host",
        width="1 + coalesce(length(host.name), 0) div 64",
    )
    return joined.drop(N_ROWS, "n_failed").withColumns(
        {
            "doc_id": F.col("doc.id"),
            "host": F.col("host.name"),
            "kept": (F.size("failed_rules") == 0) & ~F.col("host_rejected"),
        }
    )


def drop_rejected(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_documents``, preserving all input columns."""
    return exclude_documents(
        docs,
        evaluate_documents(docs, host_col, rules).filter(~F.col("kept")),
        document_key(host_col),
    )


def _host_name(host_or_url: Column) -> Column:
    name = F.regexp_extract(
        F.lower(F.trim(host_or_url)),
        r"^(?:[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return F.nullif(name, F.lit(""))
