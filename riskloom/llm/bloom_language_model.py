"""Text scoring with a word n-gram model whose counts are stored in a log-frequency Bloom filter.

Probabilities are interpolated with absolute discounting. Given a history ``h``, a word ``w`` has the probability
``(count(h w) - discount + backoff(h) * P(w | shorter history)) / count(h)``, where ``backoff(h)`` is the part of the
history's count not assigned to its stored n-grams. All three counts come from probing the filter.

The filter grows with the corpus. It is broadcast if it fits in ``max_broadcast_bytes``; otherwise it stays sharded
across the executors and the keys are shuffled to the shards. Both strategies give the same scores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.llm.documents import text_or_empty
from riskloom.llm.kernels import (
    chunk_slices,
    distinct,
    sizes_to_offsets,
    chunked_udf,
    run_starts,
)
from riskloom.llm.log_bloom import LogFrequencyFilter, Quantiser
from riskloom.llm.ngram_counts import (
    BLOCK_BYTES,
    build_filter_shards,
    higher_order_ngrams,
    backoff_keys,
    backoff_unit,
    tokenize,
)
from riskloom.llm.sharded_probes import probe_shards, make_probe, block_number
from riskloom.workspace import checkpoint

MAX_BROADCAST_BYTES = 256 << 20


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters of the n-gram model.

    All n-grams up to ``order`` are stored. A ``min_count`` above 1 trades accuracy for a smaller filter: rarer
    higher-order n-grams are pruned, and their mass backs off to the shorter history. ``pseudo_count`` is added to every
    unigram count, including that of the unknown word.
    """

    order: int = 2
    min_count: int = 1
    discount: float = 0.75
    pseudo_count: float = 0.1
    quantiser_base: float = 1.5


@dataclass(frozen=True)
class Smoother:
    """Converts Bloom filter probe results into smoothed probabilities."""

    settings: NgramSettings
    n_tokens: int
    n_types: int

    def log10_probabilities(
        self, texts: pa.Array, probe: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Return the log10 probability of each text. ``probe`` maps keys to their quantised count codes."""
        settings = self.settings
        quantiser = Quantiser(self.settings.quantiser_base)

        def lookup_counts(keys: np.ndarray, order: int) -> np.ndarray:
            unique_keys, inverse = distinct(keys)
            decoded = quantiser.decode(probe(unique_keys))
            return (decoded + (decoded > 0) * (order > 1) * (settings.min_count - 1))[
                inverse
            ]

        tokens, offsets = tokenize(texts)
        counts = lookup_counts(tokens, 1)
        probability = (counts + settings.pseudo_count) / (
            self.n_tokens + settings.pseudo_count * (self.n_types + 1)
        )
        for order, (pos, histories, keys) in enumerate(
            higher_order_ngrams(tokens, offsets, settings.order), 2
        ):
            # An n-gram's count is bounded by its prefix and suffix counts; this saves probes and most false positives.
            total = np.roll(counts, 1)[pos]
            backoff = lookup_counts(backoff_keys(histories), 1)
            seen = np.flatnonzero((total > 0) & (backoff > 0))
            pos = pos[seen]
            total = total[seen]
            backoff = backoff[seen] * backoff_unit(
                settings.min_count, settings.discount
            )
            ngram_counts = np.minimum(
                lookup_counts(keys[seen], order), np.minimum(total, counts[pos])
            )
            discounted = np.maximum(ngram_counts - settings.discount, 0)
            probability[pos] = (
                discounted + np.minimum(backoff, total) * probability[pos]
            ) / total
            counts = np.zeros(len(tokens))
            counts[pos] = ngram_counts
        return pa.array(
            np.add.reduceat(np.log10(np.minimum(probability, 1)), offsets[:-1])
        )

    def keys_needed(self, texts: pa.Array) -> np.ndarray:
        """Return the distinct keys that scoring these texts may probe, in ascending order."""
        tokens, offsets = tokenize(texts)
        key_arrays = [tokens]
        for _, histories, keys in higher_order_ngrams(
            tokens, offsets, self.settings.order
        ):
            key_arrays += [keys, backoff_keys(histories)]
        sorted_keys = np.sort(np.concatenate(key_arrays))
        return sorted_keys[run_starts(sorted_keys)]


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model: the filter's ``shards`` in shared storage, their count and total size, and the smoother."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    smoother: Smoother

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add or replace a ``score`` column holding the log10 probability of each document's full text.

        Null texts are treated as empty and contain only the end token. Identical texts get identical scores.
        """
        smoother = self.smoother
        if self.n_bytes > max_broadcast_bytes:
            return self._score_at_shards(docs.drop("score"))
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            self._whole_filter()
        )

        def score_chunk(texts: pa.Array) -> pa.Array:
            return smoother.log10_probabilities(
                texts, LogFrequencyFilter(*broadcast_filter.value).codes
            )

        return docs.withColumn(
            "score", chunked_udf(score_chunk, "double")(text_or_empty())
        )

    def _whole_filter(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect the shards into a preallocated array, one partition at a time, and return it with shard offsets."""
        sizes = np.ones(self.n_shards, np.int64)
        for shard, n_bytes in self.shards.select("shard", F.length("words")).collect():
            sizes[shard] = n_bytes // 8
        words = np.zeros(sizes.sum(), np.uint64)
        offsets = sizes_to_offsets(sizes)
        for shard, packed in self.shards.toLocalIterator():
            words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
                packed, np.uint64
            )
        return words, offsets

    def _score_at_shards(self, docs: DataFrame) -> DataFrame:
        """Score each block by probing the distributed shards. Rows are shuffled once, to cogroup with the results."""
        smoother = self.smoother
        rows = checkpoint(
            docs.select(
                F.struct("*").alias("row"), block_number(text_or_empty()).alias("block")
            )
        )
        texts = rows.select("block", F.col("row.text").cast("string").alias("text"))
        probe_results = probe_shards(
            texts, smoother.keys_needed, self.shards, self.n_shards
        )
        schema = rows.select("row", F.lit(0.0).alias("score")).schema
        arrow_schema = to_arrow_schema(schema)

        def score_block(block, block_results):
            block_rows = block["row"].combine_chunks()
            probe = make_probe(block_results)
            block_texts = block_rows.field("text").cast(pa.string())
            scores = [
                smoother.log10_probabilities(block_texts[chunk], probe)
                for chunk in chunk_slices(block_texts)
            ]
            return pa.table([block_rows, pa.concat_arrays(scores)], schema=arrow_schema)

        scored = (
            rows.groupBy("block")
            .cogroup(probe_results.groupBy("block"))
            .applyInArrow(score_block, schema)
        )
        return scored.select("row.*", "score")


def fit_bloom_model(
    docs: DataFrame, settings: NgramSettings = NgramSettings()
) -> BloomLanguageModel:
    """Fit a model by counting the n-grams of every full text and storing the counts in a Bloom filter.

    Texts are split on ASCII whitespace, ASCII-lowercased and given one end token each. Null texts are treated as empty
    and duplicate rows are counted each time. If the input is empty, every token is unknown and every score is 0.
    """
    texts = docs.select(text_or_empty().alias("text"))
    n_shards = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BLOCK_BYTES + 1
    count_args = (
        settings.order,
        settings.min_count,
        settings.discount,
        Quantiser(settings.quantiser_base),
    )
    raw_shards = build_filter_shards(texts, n_shards, *count_args)
    shards = checkpoint(raw_shards)
    # The shuffle files are many times the filter's size and would otherwise stay on disk until the next GC.
    raw_shards.rdd.cleanShuffleDependencies(blocking=True)
    totals = shards.agg(
        F.sum(F.length("words")), F.sum("n_tokens"), F.sum("n_types")
    ).first()
    n_bytes, n_tokens, n_types = (total or 0 for total in totals)
    return BloomLanguageModel(
        shards.select("shard", "words"),
        n_shards,
        n_bytes,
        Smoother(settings, n_tokens, n_types),
    )
