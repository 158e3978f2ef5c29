"""Detection of benchmark items in training documents, including edited or reworded copies.

Uses seed-and-extend: an item's rare word n-grams are hash-joined with those of the documents, and the passage around
each hit is aligned with the item by Smith-Waterman. The benchmark is the small side of the join. It is broadcast in
size-bounded shards, each matched against every document, so the corpus is never shuffled and no seed can be a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import (
    document_key,
    text_or_empty,
    join_decisions,
    exclude_documents,
)
from riskloom.llm.kernels import (
    broadcast_with_code,
    chunk_slices,
    decode_texts,
    distinct,
    lookup_sorted,
    hash_windows,
    hash_words,
    letters_and_digits,
    group_positions,
    chunked_udf,
    run_starts,
)
from riskloom.operators.spread import N_ROWS

# Word-level alignment scoring: match reward, substitution penalty and insertion/deletion penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

_LEAK_FIELDS = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_LEAK_SCHEMA = "doc struct<id: long, content: long>, leak struct<item_id: long, score: double, start: long, end: long>"


@dataclass(frozen=True)
class LeakSearchSettings:
    """Thresholds for leak detection and seed selection.

    A passage is a leak if it scores at least ``min_score`` times the alignment score of an exact copy. This threshold
    is clamped between the scores of ``chance_words`` and ``certain_words`` matches, and never exceeds an exact copy's.

    A seed is rare if the product of its words' corpus frequencies is at most ``max_seed_chance``; the rarer half of an
    item's seeds always qualifies. Rarity does not depend on the frequency of the seed itself, so an item stays
    detectable however many copies have leaked. ``shard_bytes`` bounds the benchmark text in each broadcast.
    """

    min_score: float = 0.5
    certain_words: int = 13
    chance_words: int = 8
    seed_words: int = 3
    max_seed_chance: float = 1e-7
    shard_bytes: int = 8 << 20

    def points_needed(self, n_words: int) -> int:
        """Return the minimum raw alignment score that counts as a leak of an item with ``n_words`` words."""
        min_matches = min(
            max(self.min_score * n_words, self.chance_words),
            self.certain_words,
            n_words,
        )
        return math.ceil(MATCH * min_matches)


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's raw score and its exclusive end positions in the item and the passage."""
    gap_costs = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros_like(gap_costs), (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, -MISMATCH), row[1:] - GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        if row[passage_end := row.argmax()] > best[0]:
            best = (int(row[passage_end]), item_end, int(passage_end))
    return best


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return one row per input row and leaked item, with ``doc_id``, ``item_id``, ``score``, ``start`` and ``end``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. A complete, exact copy scores 1. Positions are the best
    passage's zero-based word offsets, end exclusive. Words are case-insensitive runs of letters and digits.

    Null texts are treated as empty, and items shorter than a seed never match. Null and duplicate document or item
    ids are passed through. If either table is empty, so is the result.
    """
    leaks = _search_shards(docs, _build_seed_indexes(docs, benchmark, settings))
    return leaks.select(F.col("doc.id").alias("doc_id"), "leak.*", "doc")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` leaked and the best leak per input row; ties go to the smallest item id."""
    leaks = (
        find_leaks(docs, benchmark, settings)
        .groupBy("doc", "item_id", "score", "start", "end")
        .count()
    )
    best = F.min(
        F.struct((-F.col("score")).alias("order"), "item_id", "score", "start", "end")
    )
    summary = leaks.groupBy("doc").agg(
        F.count("*").alias("n_items"), best.alias("best"), F.max("count").alias(N_ROWS)
    )
    return join_decisions(
        docs.select("doc_id", "text"), summary, document_key(), width="2"
    ).select(
        "row.doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.score", F.lit(0.0)).alias("score"),
        F.col("best.start").alias("start_word"),
        F.col("best.end").alias("end_word"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` finds a leak, preserving all columns.

    The first shard is applied as a filter on the scan, so a single-shard benchmark needs no join however many
    documents leak. The remaining shards are searched separately and joined, since a task may hold only one shard.
    """
    first_index, *other_indexes = _build_seed_indexes(docs, benchmark, settings)

    def is_clean(texts: pa.Array) -> pa.Array:
        return pa.array(
            ~np.isin(
                np.arange(len(texts)),
                [text_idx for text_idx, _ in first_index.value.leaks_in(texts)],
            )
        )

    clean_docs = docs.filter(chunked_udf(is_clean, "boolean")(text_or_empty()))
    return (
        exclude_documents(
            clean_docs, _search_shards(docs, other_indexes), document_key()
        )
        if other_indexes
        else clean_docs
    )


def _hash_casefolded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(
        [text.casefold() for text in decode_texts(texts)], letters_and_digits
    )


def _build_seed_indexes(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSearchSettings
) -> list[Broadcast]:
    """Build and broadcast a seed index for each benchmark shard. An empty benchmark has one empty shard."""
    corpus = docs.select(text_or_empty().alias("text"))

    def build_index(shard: pa.Table) -> _SeedIndex:
        words, offsets = _hash_casefolded_words(shard["text"].combine_chunks())
        vocabulary, inverse = np.unique(words, return_inverse=True)
        word_probs = _word_frequencies(corpus, vocabulary)[inverse]
        return _SeedIndex(
            shard["item_id"].to_pylist(), words, offsets, word_probs, settings
        )

    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    n_shards = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // settings.shard_bytes + 1
    shards = (
        items.filter(F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard)
        for shard in range(n_shards)
    )
    return [
        broadcast_with_code(docs.sparkSession, build_index(shard.toArrow()))
        for shard in shards
    ]


def _search_shards(docs: DataFrame, indexes: list[Broadcast]) -> DataFrame:
    keyed_texts = docs.select(
        document_key().alias("doc"), text_or_empty().alias("text")
    )
    return reduce(
        DataFrame.unionByName, (_search_shard(keyed_texts, index) for index in indexes)
    )


def _search_shard(keyed_texts: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    def search_batches(batches):
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                if leaks := broadcast_index.value.leaks_in(batch["text"][chunk]):
                    keys = batch["doc"][chunk].take([text_idx for text_idx, _ in leaks])
                    yield pa.record_batch(
                        {"doc": keys, "leak": pa.array(leaks.values(), _LEAK_FIELDS)}
                    )

    return keyed_texts.mapInArrow(search_batches, _LEAK_SCHEMA)


def _word_frequencies(corpus: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Return each vocabulary word's relative frequency in the corpus, with add-one smoothing."""
    broadcast_vocab = corpus.sparkSession.sparkContext.broadcast(vocabulary)

    def count_words(batches):
        counts = np.zeros(len(broadcast_vocab.value) + 1, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                words, inverse = distinct(
                    _hash_casefolded_words(batch["text"][chunk])[0]
                )
                np.add.at(
                    counts,
                    lookup_sorted(broadcast_vocab.value, words),
                    np.bincount(inverse),
                )
        yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        corpus.select("text")
        .mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    totals = totals.toArrow()
    counts = np.ones(len(vocabulary) + 1)
    counts[totals["word"].to_numpy()] += totals["n"].to_numpy()
    broadcast_vocab.unpersist()
    return counts[:-1] / counts.sum()


class _SeedIndex:
    """Index of one benchmark shard: the words of its items and their rare seeds, sorted by hash."""

    def __init__(
        self,
        ids: list,
        words: np.ndarray,
        offsets: np.ndarray,
        word_probs: np.ndarray,
        settings: LeakSearchSettings,
    ):
        self.ids = ids
        self.words = words
        self.offsets = offsets
        self.search = settings
        n_seeds = np.maximum(np.diff(offsets) - settings.seed_words + 1, 0)
        item_idx, position = group_positions(n_seeds)
        starts = offsets[item_idx] + position
        seed_probs = np.prod(
            [word_probs[starts + step] for step in range(settings.seed_words)], axis=0
        )
        by_rarity = np.lexsort((seed_probs, item_idx))
        rare = by_rarity[
            (seed_probs[by_rarity] <= settings.max_seed_chance)
            | (2 * position < n_seeds[item_idx])
        ]

        pairs = np.stack(
            [
                hash_windows(words, settings.seed_words)[starts[rare]],
                item_idx[rare].astype(np.uint64),
            ]
        )
        seeds, seed_items = np.unique(pairs, axis=1)
        self.seeds = np.ascontiguousarray(seeds)
        self.seed_items = seed_items.astype(np.int64)
        self.sieve_shift = np.uint64(64 - max(20, (8 * len(seeds)).bit_length()))
        self.sieve = np.zeros(1 << (64 - int(self.sieve_shift)), bool)
        self.sieve[seeds >> self.sieve_shift] = True

    def leaks_in(self, texts: pa.Array) -> dict[tuple[int, int], tuple]:
        """Return the highest-scoring leak for each (text index, item index) pair that has one."""
        words, offsets = _hash_casefolded_words(texts)
        leaks = {}
        for text_idx, item_idx, start, end in self._passages(words, offsets):
            item_words = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            passage = words[start:end]
            threshold = self.search.points_needed(len(item_words))
            if (
                MATCH
                * np.count_nonzero(lookup_sorted(np.sort(passage), item_words) >= 0)
                < threshold
            ):
                continue
            raw_score, item_end, passage_end = smith_waterman(item_words, passage)
            score = raw_score / (MATCH * len(item_words))
            if (
                raw_score >= threshold
                and score > leaks.get((text_idx, item_idx), (None, 0.0))[1]
            ):
                match_length = smith_waterman(
                    item_words[:item_end][::-1], passage[:passage_end][::-1]
                )[2]
                match_end = int(start - offsets[text_idx]) + passage_end
                leaks[text_idx, item_idx] = (
                    self.ids[item_idx],
                    score,
                    match_end - match_length,
                    match_end,
                )
        return leaks

    def _passages(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, item index, start, end) for the merged candidate spans around seed hits."""
        windows = hash_windows(words, self.search.seed_words)
        candidates = np.flatnonzero(
            self.sieve[(windows >> self.sieve_shift).view(np.int64)]
        )
        lower, upper = (
            np.searchsorted(self.seeds, windows[candidates], side)
            for side in ("left", "right")
        )
        hit_idx, hit_offset = group_positions(upper - lower)
        pos = candidates[hit_idx]
        item_idx = self.seed_items[lower[hit_idx] + hit_offset]
        text_idx = np.searchsorted(offsets, pos, "right") - 1
        order = np.lexsort((pos, item_idx))
        order = order[(pos + self.search.seed_words <= offsets[text_idx + 1])[order]]
        pos = pos[order]
        item_idx = item_idx[order]
        text_idx = text_idx[order]

        radius = (self.offsets[item_idx + 1] - self.offsets[item_idx]) * (
            1 + MATCH // GAP
        )
        start = np.maximum(pos - radius, offsets[text_idx])
        end = np.minimum(pos + radius, offsets[text_idx + 1])
        groups = run_starts(
            np.cumsum((item_idx != np.roll(item_idx, 1)) | (start >= np.roll(end, 1)))
        )
        return zip(
            text_idx[groups],
            item_idx[groups],
            start[groups],
            np.maximum.reduceat(end, groups),
            strict=True,
        )
