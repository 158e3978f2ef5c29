"""Line-level deduplication using a suffix array over the whole corpus.

Each document is a sequence of line ids. Suffixes with a common prefix of lines form an LCP interval of the suffix
array. The interval's first occurrence, ordered by ``doc_id`` and then position, is kept, and the rest are duplicates.
Overlapping or adjacent duplicates are merged and deleted as one maximal run. Only built-in Spark operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import WORD_PATTERN, digest, with_document_key, let
from riskloom.llm.suffix_array import (
    POSITION_KEY,
    SEQUENCE_KEY,
    build_suffix_array,
    with_lcp_intervals,
)
from riskloom.operators.spread import N_ROWS, shuffle_lookup_join
from riskloom.workspace import checkpoint

MIN_LINES = 3
MIN_CHARS = 50

_NULL_ID_SENTINEL = 2**63 - 1
# In scripts that are written without spaces, each character counts as a word.
_MULTI_WORD_PATTERN = r"\S\s+\S|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{2}"


def line_dedup_report(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and deduplication statistics for each input row.

    A line is deleted if it belongs to a run that also starts earlier, in the same document or another. A run of any
    length qualifies if it contains boilerplate: a multi-word line that appears in more than one document. Single-word
    lines and lines confined to one document can repeat by chance, so a run of only those must reach ``min_lines`` lines
    or ``min_chars`` characters. ``deleted_runs`` lists the maximal deleted runs as 0-based, end-exclusive line ranges.
    ``longest_repeat`` is the length in lines of the document's longest run that also occurs at another position.

    Lines are split on line feeds and compared exactly. Lines with no words are ignored when comparing runs, and are
    removed only if they fall inside a deleted run. Null text stays null, and fully duplicated text becomes empty.
    Null ids sort last. Rows with the same id and text are treated as one document, not as duplicates of each other;
    rows that share only the id are ordered by a hash of their text. Empty input returns no rows.
    """
    runs = F.coalesce("runs", F.array())
    return _with_deduplicated_text(
        docs.select("doc_id", "text"), min_lines, min_chars
    ).select(
        "row.doc_id",
        F.col("text_left").alias("text"),
        F.aggregate(runs, F.lit(0), lambda acc, run: acc + run["end"] - run["start"])
        .cast("long")
        .alias("n_lines_deleted"),
        F.coalesce("longest_repeat", F.lit(0)).alias("longest_repeat"),
        runs.alias("deleted_runs"),
    )


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate lines as in ``line_dedup_report`` and drop the documents that lose all their words."""
    deduplicated = _with_deduplicated_text(docs, min_lines, min_chars)
    retained = deduplicated.filter(~F.coalesce("emptied", F.lit(False)))
    return retained.select(
        F.col("row").withField("text", F.col("text_left")).alias("row")
    ).select("row.*")


def _with_deduplicated_text(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    lines = _repeated_lines(docs)
    suffixes = with_lcp_intervals(
        build_suffix_array(lines.select(*POSITION_KEY, "symbol")), min_lines
    )
    runs = _find_maximal_runs(lines, _original_depths(suffixes), min_lines, min_chars)
    rows = shuffle_lookup_join(
        with_document_key(docs, F.struct(*_sequence_key())), runs, "doc"
    )
    text = F.col("row.text")
    return rows.withColumn(
        "text_left",
        F.when(F.size("runs") > 0, _remove_line_runs(text, F.col("runs"))).otherwise(
            text
        ),
    )


def _sequence_key() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64("text").alias("version"),
    ]


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once. A repeated run cannot span a unique line, so those become gaps."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        metadata = F.struct(
            digest(line).alias("symbol"),
            line_number.alias("number"),
            F.length(line).alias("n_chars"),
        )
        return F.when(
            line.rlike(WORD_PATTERN),
            metadata.withField("several_words", line.rlike(_MULTI_WORD_PATTERN)),
        )

    non_blank_lines = F.array_compact(
        F.transform(F.split("text", "\n"), build_line_struct)
    )
    doc_lines = docs.select(
        *_sequence_key(), non_blank_lines.alias("lines")
    ).withColumn("n_lines", F.size("lines"))
    # Use posexplode_outer so Catalyst does not infer a filter before the explode, which would hash every line again.
    exploded = doc_lines.select(
        *SEQUENCE_KEY, "n_lines", F.posexplode_outer("lines").alias("position", "line")
    )
    lines = checkpoint(exploded.select(*POSITION_KEY, "n_lines", "line.*")).filter(
        F.col("position").isNotNull()
    )
    is_shared = (
        (F.min("doc") < F.max("doc")) | (F.min("version") < F.max("version"))
    ).alias("shared")
    repeated = (
        lines.groupBy("symbol")
        .agg(F.count("*").alias(N_ROWS), is_shared)
        .filter(F.col(N_ROWS) > 1)
    )
    matched = shuffle_lookup_join(lines, repeated, "symbol", "inner")
    is_boilerplate = F.bool_or(F.col("shared") & F.col("several_words")).alias(
        "boilerplate"
    )
    return checkpoint(
        matched.groupBy(*lines.columns)
        .agg(F.count("*").alias(N_ROWS), is_boilerplate)
        .drop("several_words")
    )


def _original_depths(suffixes: DataFrame) -> DataFrame:
    """Return rows whose ``copied`` sums, per suffix, to the depth of its deepest interval with an earlier member."""
    suffixes = checkpoint(suffixes.select(*POSITION_KEY, "intervals", "longest_repeat"))
    first_occurrences = (
        suffixes.select(
            *POSITION_KEY, F.posexplode("intervals").alias("depth", "interval")
        )
        .groupBy("interval", "depth")
        .agg(F.min(F.struct(*POSITION_KEY)).alias("earliest"))
        .select("earliest.*", F.lit(-1).alias("copied"))
    )
    depths = suffixes.select(
        *POSITION_KEY, F.size("intervals").alias("copied"), "longest_repeat"
    )
    return depths.unionByName(first_occurrences, allowMissingColumns=True)


def _find_maximal_runs(
    lines: DataFrame, depths: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the merged ``runs`` to delete and an ``emptied`` flag for each document with repeated lines."""
    metadata_cols = (
        "number",
        "n_chars",
        "boilerplate",
        "n_lines",
        "longest_repeat",
        N_ROWS,
    )
    line_stats = (
        lines.drop("symbol")
        .unionByName(depths, allowMissingColumns=True)
        .repartition(*SEQUENCE_KEY)
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum("copied").alias("copied"),
            *(F.max(col_name).alias(col_name) for col_name in metadata_cols),
        )
    )
    doc_window = Window.partitionBy(*SEQUENCE_KEY).orderBy("position")
    position = F.col("position")
    run_length = F.col("copied")
    deleted_pos = F.col("deleted")

    def sum_over_run(col_name: str) -> Column:
        lead_values = (
            F.when(run_length > n, F.lead(col_name, n).over(doc_window).cast("int"))
            for n in range(min_lines - 1)
        )
        return sum((value.otherwise(0) for value in lead_values), F.lit(0))

    should_delete = (
        (run_length >= min_lines)
        | (sum_over_run("n_chars") >= min_chars)
        | (sum_over_run("boilerplate") > 0)
    )
    flagged = (
        line_stats.withColumn("end", F.when(should_delete, position + run_length))
        .withColumn(
            "deleted", F.when(F.max("end").over(doc_window) > position, position)
        )
        .withColumns(
            {
                "opens": deleted_pos.isNotNull()
                & ~F.lag(deleted_pos).over(doc_window).eqNullSafe(position - 1),
                "closes": deleted_pos.isNotNull()
                & ~F.lead(deleted_pos).over(doc_window).eqNullSafe(position + 1),
            }
        )
    )
    per_document = flagged.groupBy(*SEQUENCE_KEY).agg(
        F.sort_array(F.collect_list(F.when(F.col("opens"), F.col("number")))).alias(
            "start"
        ),
        F.sort_array(
            F.collect_list(F.when(F.col("closes"), F.col("number") + 1))
        ).alias("end"),
        (F.count(deleted_pos) == F.max("n_lines")).alias("emptied"),
        F.max("longest_repeat").alias("longest_repeat"),
        F.max(N_ROWS).alias(N_ROWS),
    )
    runs = F.arrays_zip("start", "end").alias("runs")
    return per_document.select(
        F.struct(*SEQUENCE_KEY).alias("doc"), runs, "emptied", "longest_repeat", N_ROWS
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def keep_lines_outside_runs(lines: Column) -> Column:
        starts = F.array_prepend(runs["end"], 0)
        ends = F.array_append(runs["start"], F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return F.array_join(let(F.split(text, "\n"), keep_lines_outside_runs), "\n")
