"""Count the word n-grams of a corpus and store them in a sharded log-frequency Bloom filter.

There are about as many distinct n-grams as words, so they are not shuffled as individual rows. Each task pre-aggregates
its counts and sends them to their shards as packed arrays, so a frequent n-gram takes one entry per text block rather
than one per occurrence. The shard count scales with the corpus, keeping each shard at about a million entries per
n-gram length. The task that aggregates the n-grams also inserts them into the filter, so only the filter bits and the
history counts are shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.kernels import (
    GOLDEN_RATIO_64,
    chunk_slices,
    decode_texts,
    hash_words,
    group_positions,
    mix,
    sizes_to_offsets,
    packed,
    run_starts,
    unpack_array,
)
from riskloom.llm.log_bloom import Quantiser, build_shard, assign_shards, insert_keys

# The token that ends every text. It is also the history of a text's first word.
END_TOKEN = GOLDEN_RATIO_64
BLOCK_BYTES = 8 << 20

_MAX_PENDING_ENTRIES = 1 << 21
_NO_WORD = np.uint32(0)
# Sentinel in the length column that marks the row containing a shard's filter.
_FILTER_MARKER = -1


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed tokens (each text's words followed by ``END_TOKEN``) and the offsets of the texts."""
    tokens, sizes = [], []
    for chunk in chunk_slices(texts):
        words, offsets = hash_words(decode_texts(texts[chunk]))
        tokens.append(np.insert(words, offsets[1:], END_TOKEN))
        sizes.append(np.diff(offsets) + 1)
    return np.concatenate(tokens), sizes_to_offsets(np.concatenate(sizes))


def higher_order_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the last-token indices, history keys and n-gram keys for each n-gram length from 2 to ``order``."""
    positions = group_positions(np.diff(offsets))[1]
    keys = tokens
    for length in range(2, order + 1):
        histories = np.roll(keys, 1)
        keys = _ngram_keys(histories, _fingerprints(tokens))
        end_indices = np.flatnonzero(positions >= length - 2)
        yield end_indices, histories[end_indices], keys[end_indices]


def backoff_keys(histories: np.ndarray) -> np.ndarray:
    """Return the filter key for each history's backoff count, the mass freed by discounting and the count cutoff."""
    return histories ^ np.uint64(0xFFFFFFFF)


def backoff_unit(min_count: int, discount: float) -> float:
    """Return the storage unit for backoff counts.

    Without a cutoff, backoff counts are exact multiples of the discount and need no rounding.
    """
    return discount if min_count == 1 and discount > 0 else 1.0


def build_filter_shards(
    texts: DataFrame,
    n_shards: int,
    order: int,
    min_count: int,
    discount: float,
    quantiser: Quantiser,
) -> DataFrame:
    """Return one row per non-empty shard with its bit array as bytes (``words``), ``n_tokens`` and ``n_types``."""

    def count_block_ngrams(batches):
        for batch in batches:
            for block in chunk_slices(batch["text"], BLOCK_BYTES):
                tokens, offsets = tokenize(batch["text"][block])
                keys, counts = np.unique(tokens, return_counts=True)
                no_words = np.full(len(keys), _NO_WORD)
                yield _partition_by_shard(
                    1,
                    keys,
                    n_shards,
                    history=keys,
                    word=no_words,
                    n=counts.astype(np.uint32),
                )
                for length, (end_indices, histories, keys) in enumerate(
                    higher_order_ngrams(tokens, offsets, order), 2
                ):
                    indices, counts = _sum_by_key(keys, np.ones(len(keys), np.uint32))
                    history = histories[indices]
                    word = _fingerprints(tokens[end_indices[indices]])
                    yield _partition_by_shard(
                        length,
                        keys[indices],
                        n_shards,
                        history=history,
                        word=word,
                        n=counts,
                    )

    def encode_backoff_counts(backoff_counts: np.ndarray) -> np.ndarray:
        return quantiser.encode(
            np.maximum(np.round(backoff_counts / backoff_unit(min_count, discount)), 1)
        )

    def aggregate_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit a shard's filter and history counts.

        Rows with length 0 hold the discounted counts of the retained n-grams, summed per history.
        """
        filter_keys, codes, n_reserved = [], [], 0
        for length, (histories, words, counts) in _merge_counts(batches):
            cutoff = min_count if length > 1 else 1
            retained_indices = np.flatnonzero(counts >= cutoff)
            histories = histories[retained_indices]
            counts = counts[retained_indices].astype(float)
            keys = _ngram_keys(histories, words[retained_indices])
            filter_keys.append(keys)
            codes.append(quantiser.encode(counts - (cutoff - 1)))
            if length == 1 or length < order:
                n_reserved += encode_backoff_counts(counts).sum()
                yield _partition_by_shard(length, keys, n_shards, key=keys, n=counts)
            if length > 1:
                indices, discounted_totals = _sum_by_key(histories, counts - discount)
                yield _partition_by_shard(
                    0,
                    histories[indices],
                    n_shards,
                    key=histories[indices],
                    n=discounted_totals,
                )
        bits = build_shard(
            np.concatenate(filter_keys), np.concatenate(codes), n_reserved
        )
        packed_columns = {
            "key": packed(bits, sizes_to_offsets([len(bits)])),
            "n": packed(np.zeros(1), sizes_to_offsets([1])),
        }
        yield pa.record_batch(
            {
                "shard": [group_key[0].as_py()],
                "length": [_FILTER_MARKER],
                **packed_columns,
            }
        )

    def add_backoff_counts(rows):
        is_filter = rows["length"].to_numpy() == _FILTER_MARKER
        count_rows = rows.filter(~is_filter)
        sizes = np.array(
            [len(keys.as_buffer()) // 8 for keys in count_rows["key"]], np.int64
        )
        lengths = np.repeat(count_rows["length"].to_numpy(), sizes)
        bits = unpack_array(rows.filter(is_filter)["key"], np.uint64)
        n_tokens = 0
        if len(lengths):
            keys = unpack_array(count_rows["key"], np.uint64)
            counts = unpack_array(count_rows["n"], float)
            indices, backoff_counts = _sum_by_key(
                keys, np.where(lengths > 0, counts, -counts)
            )
            is_history = np.isin(keys[indices], keys[lengths == 0])
            bits = insert_keys(
                bits,
                backoff_keys(keys[indices][is_history]),
                encode_backoff_counts(backoff_counts[is_history]),
            )
            n_tokens = int(counts[lengths == 1].sum())
        totals = {"n_tokens": [n_tokens], "n_types": [np.count_nonzero(lengths == 1)]}
        return pa.table(
            {"shard": rows["shard"][:1], "words": [bits.tobytes()], **totals}
        )

    return (
        texts.mapInArrow(
            count_block_ngrams,
            "shard long, length long, history binary, word binary, n binary",
        )
        .groupBy("shard")
        .applyInArrow(aggregate_shard, "shard long, length long, key binary, n binary")
        .groupBy("shard")
        .applyInArrow(
            add_backoff_counts, "shard long, words binary, n_tokens long, n_types long"
        )
    )


def _fingerprints(tokens: np.ndarray) -> np.ndarray:
    return tokens.astype(np.uint32) | np.uint32(1)


def _ngram_keys(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.where(
        words == _NO_WORD, histories, mix(histories + words * GOLDEN_RATIO_64)
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence and the sum of the values for each distinct key, in ascending key order."""
    sort_order = np.argsort(keys)
    starts = run_starts(keys[sort_order])
    return sort_order[starts], np.add.reduceat(
        values[sort_order], starts, dtype=values.dtype
    )


def _merge_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Yield histories, words and total counts in key order for each n-gram length.

    Counts are merged incrementally so that duplicate keys do not accumulate in memory.
    """

    def compact(parts: list) -> tuple[np.ndarray, ...]:
        histories, words, counts = (
            np.concatenate(column) for column in zip(*parts, strict=True)
        )
        indices, totals = _sum_by_key(
            _ngram_keys(histories, words), counts.astype(np.int64)
        )
        return histories[indices], words[indices], totals

    dtypes = {"history": np.uint64, "word": np.uint32, "n": np.uint32}
    parts_by_length = {}
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths).tolist():
            rows, parts = batch.filter(lengths == length), parts_by_length.setdefault(
                length, []
            )
            parts.append(
                [unpack_array(rows[name], dtype) for name, dtype in dtypes.items()]
            )
            if sum(len(part[0]) for part in parts[1:]) > _MAX_PENDING_ENTRIES:
                parts[:] = [compact(parts)]
    for length in sorted(parts_by_length):
        yield length, compact(parts_by_length.pop(length))


def _partition_by_shard(
    length: int, sorted_keys: np.ndarray, n_shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per shard, with its slice of each column packed as bytes."""
    shards = assign_shards(sorted_keys, n_shards)
    starts = run_starts(shards)
    offsets = np.append(starts, len(shards))
    packed_columns = {name: packed(values, offsets) for name, values in columns.items()}
    return pa.record_batch(
        {
            "shard": shards[starts],
            "length": np.full(len(starts), length),
            **packed_columns,
        }
    )
