"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import math
import random
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.secret_scan import AllowList, find_secrets, window_entropies
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_input_columns_preserved,
    collect_by_id,
    random_text,
    with_colliding_columns,
)


def make_fake_key(seed, alphabet, length=40):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def scan(table, texts, **options):
    findings = collect_by_id(
        find_secrets(table(DOCUMENT_SCHEMA, *enumerate(texts)), **options)
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in findings[doc_id].secrets]
        for doc_id, text in enumerate(texts)
    ]


@settings(deadline=None)
@given(st.text("abc01+", min_size=8, max_size=60), st.integers(1, 8))
def test_incremental_entropy_matches_brute_force(candidate, window_size):
    window_counts = [
        Counter(candidate[start : start + window_size])
        for start in range(len(candidate) - window_size + 1)
    ]
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]
    assert window_entropies(candidate, window_size) == pytest.approx(expected, abs=1e-9)


def test_detects_secrets_by_pattern(table):
    hex_key = make_fake_key(1, "0123456789abcdef")
    cases = {
        f'😀 é Token = "{hex_key}"': [("assign", hex_key), ("hex", hex_key)],
        "'API_KEY':'not.a.real-one' passwd=short": [("assign", "not.a.real-one")],
        "secret=token:abcdefghij ſecret=abcdefghij": [],
        "xAKIAEXAMPLEEXAMPLE AKIASHORT": [("access", "AKIAEXAMPLEEXAMPLE")],
        f"{'a' * 31} {'0' * 32}": [("hex", "0" * 32)],
    }
    assert scan(table, list(cases)) == list(cases.values())


def test_whole_match_starts_at_keyword_and_requires_min_value_length(table):
    texts = ["😀 my_API_KEY' : 'not.a.real-one' ok", "password = short"]
    assert scan(table, texts, whole_matches=True) == [
        [("assign", "API_KEY' : 'not.a.real-one")],
        [],
    ]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ],
)
def test_detects_random_keys_by_entropy_alone(table, alphabet):
    keys = [make_fake_key(seed, alphabet) for seed in range(200)]
    findings = scan(
        table, [f"{random_text(seed, 5)} {key}." for seed, key in enumerate(keys)]
    )
    assert (
        sum(
            [value for _, value in spans] == [key] for spans, key in zip(findings, keys)
        )
        >= 196
    )


def test_sliding_window_detects_key_in_low_entropy_string(table):
    padded = (
        "x" * 5000 + make_fake_key(1, string.ascii_letters + string.digits) + "x" * 5000
    )
    assert scan(table, [padded]) == [[("entropy_base64", padded)]]


def test_ignores_benign_and_allowlisted_strings(table):
    key = make_fake_key(2, string.ascii_letters + string.digits)
    texts = [
        random_text(1, 500),
        "Donaudampfschifffahrtsgesellschaftskapitän",
        "getHttpServletRequestWrapper2Factory",
    ]
    texts += [
        "src/main/java/org/Widget_builder-v2",
        "123E4567-e89b-12d3-A456-426614174000",
        f"image/png;base64,{key[::-1]}",
    ]
    texts += [
        f"sha384-{key[5:]}",
        string.ascii_letters,
        "4417744280351547123456789",
        key,
    ]
    assert scan(table, texts, allow=AllowList(values=frozenset([key]))) == [[]] * len(
        texts
    )


def test_handles_edge_case_rows(table):
    long_text = f"{random_text(1, 300_000)} password=madeupvalue"
    docs = with_colliding_columns(
        table(DOCUMENT_SCHEMA, (1, None), (2, ""), (None, long_text), (None, long_text))
    )
    findings = find_secrets(docs.selectExpr("*", "1 AS secrets")).collect()
    assert [row.secrets for row in findings] == [
        [],
        [],
        *[[("assign", len(long_text) - 11, len(long_text))]] * 2,
    ]
    assert_input_columns_preserved(findings)
    assert find_secrets(table(DOCUMENT_SCHEMA)).collect() == []
