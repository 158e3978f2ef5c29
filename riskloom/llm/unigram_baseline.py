"""Compute unquantised unigram scores as a baseline for language models.

The most frequent repeated words are looked up in a size-limited broadcast table, which keeps hot keys out of the
shuffle. All other words are joined with the full vocabulary, so the result does not depend on that limit.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import text_or_empty
from riskloom.llm.kernels import chunk_slices, lookup_sorted, to_list_array, chunked_udf
from riskloom.llm.ngram_counts import BLOCK_BYTES, tokenize
from riskloom.operators.spread import N_ROWS, lookup_join
from riskloom.workspace import checkpoint

MAX_BROADCAST_WORDS = 2_000_000


def with_unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    pseudo_count: float = 0.1,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` to the documents, and drop ``text``.

    The score sums ``log10((count + pseudo_count) / (N + pseudo_count * (V + 1)))`` over a text's tokens, where N is the
    number of training tokens and V is the vocabulary size. Tokenization matches ``fit_bloom_model``, and tokens are
    identified by 64-bit hashes. Null texts are treated as empty, rows are not deduplicated, and existing columns with
    any of the four output names are replaced.
    """
    vocabulary = checkpoint(_token_counts(train_docs))
    band = F.floor(F.log2("n")).alias("band")
    band_stats = (
        vocabulary.groupBy(band)
        .agg(F.count("*").alias("types"), F.sum("n").alias("tokens"))
        .collect()
    )
    n_tokens = sum(row.tokens for row in band_stats)
    vocab_size = sum(row.types for row in band_stats)
    min_broadcast_band = 1
    while (
        sum(row.types for row in band_stats if row.band >= min_broadcast_band)
        > max_broadcast_words
    ):
        min_broadcast_band += 1

    frequent_vocab = (
        vocabulary.filter(band >= min_broadcast_band).toArrow().sort_by("token")
    )
    gains = np.append(np.log10(frequent_vocab["n"].to_numpy() / pseudo_count + 1), 0)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (frequent_vocab["token"].to_numpy(), gains)
    )

    def score_frequent_tokens(texts: pa.Array) -> pa.Array:
        frequent_tokens, frequent_gains = broadcast_vocab.value
        tokens, offsets = tokenize(texts)
        unique_tokens, inverse = np.unique(tokens.view(np.int64), return_inverse=True)
        vocab_indices = lookup_sorted(frequent_tokens, unique_tokens)[inverse]
        rare_indices = np.flatnonzero(vocab_indices < 0)
        rare_tokens = to_list_array(
            tokens[rare_indices], np.searchsorted(rare_indices, offsets)
        )
        gain = np.add.reduceat(frequent_gains[vocab_indices], offsets[:-1])
        columns = [pa.array(np.diff(offsets)), pa.array(gain), rare_tokens]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "gain", "rare"])

    input_docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score")
    partial_scores = chunked_udf(
        score_frequent_tokens, "n_tokens long, gain double, rare array<long>"
    )(text_or_empty())
    scored_docs = input_docs.select(
        F.struct("*").dropFields("text").alias("row"), partial_scores.alias("partial")
    )
    scored_docs = checkpoint(
        scored_docs.withColumn("number", F.monotonically_increasing_id())
    )

    rare_occurrences = scored_docs.select(
        "number", F.explode("partial.rare").alias("token")
    )
    rare_counts = rare_occurrences.groupBy("token").agg(F.count("*").alias(N_ROWS))
    rare_counts = rare_counts.join(
        vocabulary.filter(band < min_broadcast_band), "token", "left"
    )
    rare_scores = lookup_join(rare_occurrences, rare_counts, "token").groupBy("number")
    rare_scores = rare_scores.agg(
        F.count("n").alias("known"),
        F.sum(F.log10(F.col("n") / pseudo_count + 1)).alias("gain"),
    )

    oov_score = math.log10(pseudo_count / (n_tokens + pseudo_count * (vocab_size + 1)))
    doc_length = F.col("partial.n_tokens")
    return scored_docs.join(rare_scores, "number", "left").select(
        "row.*",
        doc_length.alias("n_tokens"),
        (doc_length - F.size("partial.rare") + F.coalesce("known", F.lit(0))).alias(
            "n_known"
        ),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (
            doc_length * oov_score
            + F.col("partial.gain")
            + F.coalesce("gain", F.lit(0.0))
        ).alias("base_score"),
    )


def _token_counts(train_docs: DataFrame) -> DataFrame:
    def count_tokens(batches):
        for batch in batches:
            for block in chunk_slices(batch["text"], 2 * BLOCK_BYTES):
                tokens, counts = np.unique(
                    tokenize(batch["text"][block])[0], return_counts=True
                )
                yield pa.record_batch({"token": tokens.view(np.int64), "n": counts})

    partial_counts = train_docs.select(text_or_empty().alias("text")).mapInArrow(
        count_tokens, "token long, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
