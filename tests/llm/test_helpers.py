import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.kernels import CHUNK_ROWS, chunk_slices, decode_texts, hash_words
from riskloom.operators.spread import (
    SALT,
    lookup_join,
    compute_salt_counts,
    salt_join_inputs,
)
from tests.llm.support import ascii_lower, split_words


@settings(deadline=None)
@given(st.lists(st.text("abAB é\n\t\x00 😀", max_size=30), min_size=1, max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(texts)
    words_per_text = [split_words(ascii_lower(text)) for text in texts]
    assert np.diff(offsets).tolist() == [len(words) for words in words_per_text]
    all_words = [word for words in words_per_text for word in words]
    assert hashes.tolist() == [hash_words([word])[0][0] for word in all_words]
    assert len(set(hashes.tolist())) == len(set(all_words))


def test_chunks_cover_all_texts_and_are_bounded():
    texts = pa.array([None, "", "x" * 3_000_000, *["y"] * 10_000])
    sizes = [len(texts[chunk]) for chunk in chunk_slices(texts)]
    assert sum(sizes) == len(texts) and max(sizes) <= CHUNK_ROWS


def test_decode_texts_replaces_invalid_utf8():
    # Synthetic input with a deliberately invalid UTF-8 byte.
    assert decode_texts(pa.array([b"a\xffb", None]).view(pa.string())) == ["a�b", ""]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, as_if_large):
    skewed_df = spark.range(0, 300, numPartitions=10).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = (
        skewed_df.filter("key < 200").groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    assert sorted(lookup_join(skewed_df, lookup_df, "key").collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    salted_df, _ = salt_join_inputs(
        skewed_df, lookup_df, "key", compute_salt_counts(lookup_df, "key", 300)
    )
    assert salted_df.filter("key = -1").select(SALT).distinct().count() >= 7


def test_connected_components_of_shuffled_chain_and_star(table):
    chain = random.Random(1).sample(range(1000), 1000)
    leaves = range(2000, 2030)
    edges = [*zip(chain, chain[1:]), *((3000, leaf) for leaf in leaves), (7, 7)]
    actual = connected_components(
        table("node long, parent long", *((max(edge), min(edge)) for edge in edges))
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 1000)] + [
        (node, 2000) for node in [*leaves[1:], 3000]
    ]
