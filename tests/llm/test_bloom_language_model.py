import math
import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import bloom_language_model, sharded_probes
from riskloom.llm.bloom_language_model import NgramSettings, fit_bloom_model
from riskloom.llm.kernels import mix, sizes_to_offsets
from riskloom.llm.log_bloom import LogFrequencyFilter, Quantiser, build_shard
from riskloom.llm.queries import language_model_scores
from riskloom.llm.unigram_baseline import with_unigram_scores
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    assert_input_columns_preserved,
    collect_by_id,
    split_words,
    with_colliding_columns,
)
from tests.support import simulate_executor_loss


def random_walk_text(seed, n_words=60):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(n_words):
        state = (state * 7 + rng.randint(1, 3)) % 30
        words.append(f"w{state}")
    return " ".join(words)


def tokens(text):
    return [*split_words(ascii_lower(text)), None]


def exact_scorer(train_texts, order, min_count):
    """Build a reference scorer that applies the Bloom model's smoothing to exact n-gram counts."""
    counts = Counter()
    for text in train_texts:
        padded = [None, *tokens(text)]
        counts.update(
            tuple(padded[end - n : end])
            for end in range(2, len(padded) + 1)
            for n in range(1, min(order, end) + 1)
        )
    unigram_counts = [n for ngram, n in counts.items() if len(ngram) == 1]
    discounted_totals = Counter()
    for ngram, n in counts.items():
        discounted_totals[ngram[:-1]] += n - 0.75 if n >= min_count else 0

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
        backoff_prob = probability(ngram[1:])
        context_count = counts[ngram[:-1]]
        discounted_count = counts[ngram] - 0.75 if counts[ngram] >= min_count else 0
        return (
            (
                discounted_count
                + (context_count - discounted_totals[ngram[:-1]]) * backoff_prob
            )
            / context_count
            if discounted_totals[ngram[:-1]]
            else backoff_prob
        )

    def score(text):
        padded = [None, *tokens(text)]
        return sum(
            math.log10(probability(tuple(padded[max(end - order, 0) : end])))
            for end in range(2, len(padded) + 1)
        )

    return score


def test_filter_never_undercounts_and_rarely_overcounts():
    quantiser = Quantiser(1.5)
    keys = mix(np.arange(1, 100_001, dtype=np.uint64))
    counts = np.append(np.random.default_rng(1).zipf(1.6, 50_000), np.zeros(50_000))
    codes = quantiser.encode(counts)
    shard = build_shard(keys, codes)
    actual = LogFrequencyFilter(shard, sizes_to_offsets([len(shard)])).codes(keys)
    assert (actual >= codes).all() and np.mean(actual > codes) < 0.02
    assert quantiser.decode(codes) == pytest.approx(counts, rel=0.25)


def test_singleton_bigrams_are_counted_by_default(table):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(reversed(words))]
    actual = collect_by_id(
        fit_bloom_model(table(DOCUMENT_SCHEMA, (0, texts[0]))).score(
            table(DOCUMENT_SCHEMA, *enumerate(texts))
        )
    )
    assert [actual[0].score, actual[1].score] == pytest.approx(
        list(map(exact_scorer(texts[:1], 2, 1), texts)), rel=0.08
    )


@pytest.mark.parametrize("min_count", [1, 2])
@pytest.mark.parametrize("order", [2, 3])
def test_scores_approximate_exact_count_scores(table, order, min_count):
    train_texts = [random_walk_text(seed) for seed in range(150)]
    shuffled = " ".join(random.Random(1).sample(random_walk_text(500).split(), 60))
    texts = [random_walk_text(500), shuffled, "never seen words w1 w9"]
    model = fit_bloom_model(
        table(DOCUMENT_SCHEMA, *enumerate(train_texts)),
        NgramSettings(order=order, min_count=min_count),
    )
    scores = [
        row.score
        for row in sorted(
            model.score(table(DOCUMENT_SCHEMA, *enumerate(texts))).collect()
        )
    ]
    assert scores == pytest.approx(
        list(map(exact_scorer(train_texts, order, min_count), texts)), rel=0.08
    )
    assert scores[0] > scores[1] + 30


def test_sharded_scores_match_broadcast_scores_on_edge_cases(
    table, monkeypatch, as_if_large
):
    monkeypatch.setattr(bloom_language_model, "BLOCK_BYTES", 10_000)
    rows = [
        (1, None),
        (2, ""),
        (3, random_walk_text(1, 100_000)),
        (4, "W1 new"),
        (4, "W1 new"),
        (None, random_walk_text(2)),
    ]
    docs_df = with_colliding_columns(table(DOCUMENT_SCHEMA, *rows)).selectExpr(
        "*", "'old' AS score"
    )
    model = fit_bloom_model(docs_df.filter("NOT doc_id <=> 4"))
    broadcast_rows, sharded_rows = (
        model.score(docs_df, max_bytes).collect() for max_bytes in (1 << 20, 0)
    )
    assert model.n_shards > 10 and len(sharded_rows) == len(rows)
    assert Counter(broadcast_rows) == Counter(sharded_rows)
    assert broadcast_rows[0].score == broadcast_rows[1].score < 0
    assert_input_columns_preserved(sharded_rows)


def test_multi_block_scoring_preserves_scores_and_columns_after_executor_loss(
    spark, table, monkeypatch
):
    monkeypatch.setattr(bloom_language_model, "BLOCK_BYTES", 500)
    monkeypatch.setattr(sharded_probes, "BLOCK_BYTES", 2_000)
    docs_df = table(
        DOCUMENT_SCHEMA, *((n, random_walk_text(n if n % 3 else 0)) for n in range(120))
    ).repartition(3)
    docs_df = docs_df.selectExpr(
        "*", "timestamp_seconds(doc_id) AS block", "map('n', array(doc_id)) AS keys"
    )
    model = fit_bloom_model(docs_df, NgramSettings(order=3))
    expected = collect_by_id(model.score(docs_df))
    sharded_df = model.score(docs_df, max_broadcast_bytes=0)
    assert (
        model.n_shards > 2 * sharded_probes.SHARDS_PER_SEGMENT
        and collect_by_id(sharded_df) == expected
    )
    simulate_executor_loss(spark)
    assert collect_by_id(sharded_df) == expected


def test_handles_empty_input(table):
    model = fit_bloom_model(table(DOCUMENT_SCHEMA))
    assert model.score(table(DOCUMENT_SCHEMA), max_broadcast_bytes=-1).collect() == []
    assert model.score(
        table(DOCUMENT_SCHEMA, (1, "a b")), max_broadcast_bytes=-1
    ).collect() == [(1, "a b", 0.0)]
    assert model.score(table(DOCUMENT_SCHEMA)).collect() == []
    scored_df = with_unigram_scores(
        model.score(table(DOCUMENT_SCHEMA, (1, "a b"))), table(DOCUMENT_SCHEMA)
    )
    assert scored_df.collect() == [(1, 0.0, 3, 0, 0, 0.0)]


@pytest.mark.parametrize("max_broadcast_words", [3, 1000])
def test_unigram_scores_are_exact_regardless_of_broadcast_limit(
    table, max_broadcast_words
):
    train_texts = [random_walk_text(1), "É é A " * 40, None]
    texts = [random_walk_text(2), None, "a\tÉ x unknown É"]
    counts = Counter(token for text in train_texts for token in tokens(text))
    docs_df = with_colliding_columns(table(DOCUMENT_SCHEMA, *enumerate(texts)))
    actual = collect_by_id(
        with_unigram_scores(
            docs_df,
            table(DOCUMENT_SCHEMA, *enumerate(train_texts)),
            0.1,
            max_broadcast_words,
        )
    )
    for doc_id, doc_tokens in enumerate(map(tokens, texts)):
        score = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in doc_tokens
        )
        assert actual[doc_id][-4:] == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            pytest.approx(score),
        )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out = language_model_scores(spark, data_dir).filter("held_out").collect()
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )
