"""Probe a log-frequency Bloom filter that is too large to broadcast.

The filter stays on the executors, in segments of a few shards. Texts are grouped into blocks within their partitions.
Each block sends its distinct keys to their segments as packed arrays and receives those found in the filter, so a
frequent word or a heavily duplicated text is shuffled once per block rather than once per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.kernels import (
    ROW_BYTES,
    lookup_sorted,
    sizes_to_offsets,
    packed,
    run_starts,
    unpack_array,
)
from riskloom.llm.log_bloom import LogFrequencyFilter, assign_shards
from riskloom.llm.ngram_counts import BLOCK_BYTES

SHARDS_PER_SEGMENT = 16

# Approximate limits per cogroup: how many blocks' worth of keys it looks up, and how many blocks send it requests.
KEY_BLOCKS_PER_GROUP = 4
REQUESTERS_PER_GROUP = 1 << 20


def block_number(text: Column) -> Column:
    """Assign block ids to consecutive texts by cumulative size. Ids depend on partitioning and must be materialized."""

    @F.arrow_udf("long")
    def assign_local_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_offset = 0
        for sizes in batches:
            offsets = base_offset + sizes_to_offsets(
                sizes.to_numpy().astype(np.int64) + ROW_BYTES
            )
            base_offset = offsets[-1]
            yield pa.array(offsets[:-1] // BLOCK_BYTES)

    return F.shiftleft(
        F.spark_partition_id().cast("long"), 32
    ) + assign_local_block_ids(F.octet_length(text))


def probe_shards(
    blocks: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    shards: DataFrame,
    n_shards: int,
) -> DataFrame:
    """Look up each block's keys in the filter; return the hits as rows of ``block``, packed ``keys`` and ``codes``.

    ``blocks`` has ``block`` and ``text`` columns, and ``extract_keys`` returns the sorted keys for an array of texts.
    """

    def build_requests(batches):
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, end in pairwise([*run_starts(block_ids), len(block_ids)]):
                keys = extract_keys(batch["text"][start:end])
                segment_ids = assign_shards(keys, n_shards) // SHARDS_PER_SEGMENT
                starts = run_starts(segment_ids)
                request_cols = {
                    "segment": segment_ids[starts],
                    "keys": packed(keys, np.append(starts, len(keys))),
                }
                yield pa.record_batch(
                    {"block": np.full(len(starts), block_ids[start]), **request_cols}
                )

    def probe_segment(requests, segment):
        keys = unpack_array(requests["keys"], np.uint64)
        codes = np.zeros(len(keys), np.uint16)
        shard_ids = assign_shards(keys, n_shards)
        for shard, packed_words in zip(
            segment["shard"].to_pylist(), segment["words"], strict=True
        ):
            words = np.frombuffer(packed_words.as_py(), np.uint64)
            in_shard = shard_ids == shard
            codes[in_shard] = LogFrequencyFilter(
                words, sizes_to_offsets([len(words)])
            ).codes(keys[in_shard])
        hit_indices = np.flatnonzero(codes)
        offsets = np.searchsorted(
            hit_indices,
            sizes_to_offsets([len(blob.as_buffer()) // 8 for blob in requests["keys"]]),
        )
        response_cols = {
            "keys": packed(keys[hit_indices], offsets),
            "codes": packed(codes[hit_indices], offsets),
        }
        return pa.table({"block": requests["block"], **response_cols})

    n_blocks = blocks.select("block").distinct().count()
    n_segments = math.ceil(n_shards / SHARDS_PER_SEGMENT)
    n_salts = (
        n_blocks // min(n_segments * KEY_BLOCKS_PER_GROUP, REQUESTERS_PER_GROUP) + 1
    )
    requests = blocks.mapInArrow(
        build_requests, "block long, segment long, keys binary"
    )
    requests = requests.withColumn("part", F.pmod(F.hash("block"), F.lit(n_salts)))
    segments = shards.withColumn("segment", F.expr(f"shard div {SHARDS_PER_SEGMENT}"))
    segments = segments.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    cogrouped = requests.groupBy("segment", "part").cogroup(
        segments.groupBy("segment", "part")
    )
    return cogrouped.applyInArrow(
        probe_segment, "block long, keys binary, codes binary"
    )


def make_probe(responses: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Build a key-to-code lookup function from one block's probe responses, for use in place of the full filter."""
    keys, first_indices = np.unique(
        unpack_array(responses["keys"], np.uint64), return_index=True
    )
    codes = np.append(unpack_array(responses["codes"], np.uint16)[first_indices], 0)
    return lambda query_keys: codes[lookup_sorted(keys, query_keys)]
