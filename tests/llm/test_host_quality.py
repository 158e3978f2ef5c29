import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.host_quality import fit_beta_prior, drop_rejected, evaluate_documents
from tests.llm.support import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    assert_input_columns_preserved,
    collect_by_id,
    random_text,
    split_words,
    with_colliding_columns,
)


def brute_force_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(table):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "😀\t",
        "# |\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(200)]
    texts += [
        None,
        "",
        "x x x x x",
        "x x x x x x",
        f"{random_text(1, 50_000)} {random_text(1, 7)}",
        "la " * 50_000,
    ]
    actual = collect_by_id(
        evaluate_documents(
            table(
                DOCUMENT_WITH_SOURCE_SCHEMA,
                *((doc_id, text, "site") for doc_id, text in enumerate(texts)),
            )
        )
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == brute_force_statistics(text)


def test_each_quality_issue_fails_only_its_matching_rule(table):
    clean_text = random_text(1, 60)
    texts = [
        clean_text,
        "too few words",
        f"{clean_text} {clean_text}",
        clean_text.replace(" ", " | "),
        clean_text.upper(),
    ]
    texts.append(
        "\n".join(f"menu\nhome\nlogin\n{random_text(seed, 9)}" for seed in range(8))
    )
    actual = collect_by_id(
        evaluate_documents(
            table(
                DOCUMENT_WITH_SOURCE_SCHEMA,
                *((doc_id, text, None) for doc_id, text in enumerate(texts)),
            )
        )
    )
    rule_names = [
        "too_short",
        "repeated_words",
        "symbols",
        "capitals",
        "duplicate_lines",
    ]
    assert [actual[doc_id].failed_rules for doc_id in range(6)] == [
        [],
        *([name] for name in rule_names),
    ]
    assert [doc_id for doc_id, row in actual.items() if row.kept] == [0]


def test_rejects_high_failure_host_only_with_enough_samples(table, as_if_large):
    hosts = {f"good{i}.example": (40, 3 + i % 3) for i in range(12)}
    hosts |= {"spam.example": (60, 48), "small.example": (3, 2)}
    pages = [
        (host, page < n_bad)
        for host, (n_pages, n_bad) in hosts.items()
        for page in range(n_pages)
    ]
    rows = [
        (
            doc_id,
            "junk" if is_bad else random_text(doc_id, 20),
            f"https://WWW.{host}:443/{doc_id}",
        )
        for doc_id, (host, is_bad) in enumerate(pages)
    ]
    actual = evaluate_documents(table(DOCUMENT_WITH_SOURCE_SCHEMA, *rows)).collect()
    assert {row.host for row in actual if row.host_rejected} == {"spam.example"}
    assert {row.doc_id for row in actual if row.kept} == {
        doc_id
        for doc_id, (host, is_bad) in enumerate(pages)
        if not is_bad and "spam" not in host
    }


def test_keeps_clean_host_in_low_quality_corpus(table):
    rows = [(doc_id, "junk", f"host{doc_id % 5}") for doc_id in range(50)] + [
        (50, random_text(1, 20), "clean")
    ]
    assert [
        row.doc_id
        for row in drop_rejected(table(DOCUMENT_WITH_SOURCE_SCHEMA, *rows)).collect()
    ] == [50]


def test_fit_beta_prior_recovers_true_parameters(table):
    rng = np.random.default_rng(1)
    sizes = rng.integers(5, 200, 4000)
    hosts_df = table(
        "n_rows long, n_failed long",
        *zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 4000)).tolist()),
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_handles_edge_case_rows(table):
    valid_rows = [
        (1, random_text(1, 20), "a"),
        (1, random_text(1, 20), "a"),
        (None, random_text(2, 20), "a"),
        (2, random_text(3, 20), None),
    ]
    actual = drop_rejected(
        with_colliding_columns(
            table(
                DOCUMENT_WITH_SOURCE_SCHEMA,
                *valid_rows,
                (1, "", "a"),
                (None, None, None),
            )
        )
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(valid_rows)
    assert_input_columns_preserved(actual)
    assert drop_rejected(table(DOCUMENT_WITH_SOURCE_SCHEMA)).collect() == []
