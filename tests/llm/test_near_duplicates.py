from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import near_duplicates
from riskloom.llm.bag_minhash import (
    Bags,
    shingle_bags,
    minhash_signatures,
    weighted_jaccard,
)
from riskloom.llm.kernels import mix
from riskloom.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_duplicate_classes,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    assert_input_columns_preserved,
    collect_by_id,
    replace_words,
    random_text,
    split_words,
    with_colliding_columns,
)


def shingle_counts(text):
    words = split_words(ascii_lower(text))
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts):
    bags, class_ids = [shingle_counts(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if jaccard_similarity(bags[i], bags[j]) >= 0.8:
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def make_near_duplicate_texts():
    """Build variants above and below the similarity threshold, a transitive chain with dissimilar
    endpoints, and texts that differ only in shingle counts.
    """
    texts = [
        replace_words(random_text(base_seed, 150), seed, seed % 6)
        for base_seed in range(2)
        for seed in range(24)
    ]
    texts.append(random_text(9, 150))
    for step in range(8):
        texts.append(replace_words(texts[-1], 100 + step, 2))
    return [
        *texts,
        *("a b c d e f " * n for n in (10, 11, 30)),
        random_text(0, 150).upper(),
        *(random_text(n, 40) for n in (20, 21)),
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [7]),
        ([1000, 5, 1], [600, 40, 0]),
        ([2, 4, 8], [3, 5, 9]),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    weights = np.array([one, other])
    bag_ids, element_ids = np.nonzero(weights)
    first, second = minhash_signatures(
        Bags(
            2,
            bag_ids,
            mix(element_ids.astype(np.uint64) + 1),
            weights[bag_ids, element_ids],
        ),
        20_000,
    )
    assert np.isfinite(first).all()
    assert np.mean(first == second) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", random_text(1, 3000), "one two", "x " * 500]
    batch_signatures = minhash_signatures(shingle_bags(texts, 5), 240)
    assert all(
        (minhash_signatures(shingle_bags([text], 5), 240)[0] == signature).all()
        for text, signature in zip(texts, batch_signatures)
    )


def test_weighted_jaccard_is_exact():
    texts = [*make_near_duplicate_texts(), "", "one two", "two one"]
    expected = [
        [
            jaccard_similarity(shingle_counts(left), shingle_counts(right))
            for right in texts
        ]
        for left in texts
    ]
    assert (
        weighted_jaccard(
            [shingle_bags(texts[:20], 5), shingle_bags(texts[20:], 5)]
        ).tolist()
        == expected
    )


def test_duplicate_classes_match_brute_force(table):
    texts = make_near_duplicate_texts()
    actual = collect_by_id(
        find_duplicate_classes(table(DOCUMENT_SCHEMA, *enumerate(texts)))
    )
    expected = brute_force_clusters(texts)
    assert 5 < len(set(expected)) < len(texts) - 20
    for doc_id, class_id in enumerate(expected):
        assert actual[doc_id] == (
            doc_id,
            class_id,
            expected.count(class_id),
            doc_id != class_id,
        )


def test_small_blocks_and_shuffle_joins_match_brute_force(table, as_if_large):
    texts = make_near_duplicate_texts()
    actual = collect_by_id(
        find_duplicate_classes(
            table(DOCUMENT_SCHEMA, *enumerate(texts)),
            NearDuplicateSettings(block_texts=2),
        )
    )
    assert [
        actual[doc_id].class_id for doc_id in range(len(texts))
    ] == brute_force_clusters(texts)


def test_verification_cost_is_linear_for_texts_sharing_only_a_passage(
    table, monkeypatch
):
    original_verify = near_duplicates._verify
    tile_row_counts = []

    def counting_verify(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verify", counting_verify)
    docs = table(
        DOCUMENT_SCHEMA,
        *(
            (doc_id, f"{random_text(-1, 60)} {random_text(doc_id, 25)}")
            for doc_id in range(200)
        ),
    )
    assert (
        find_duplicate_classes(docs, NearDuplicateSettings(block_texts=10))
        .filter("is_duplicate")
        .count()
        == 0
    )
    assert tile_row_counts[0] >= 200 and tile_row_counts[1] == 0


def test_keeps_one_row_per_class_with_edge_case_rows(table):
    long_text = random_text(1, 200_000)
    text_a = random_text(2, 30)
    text_b = random_text(3, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, replace_words(long_text, 1, 50)),
        (6, text_a),
        (6, text_a),
        (None, text_a),
    ]
    rows += [(6, text_b), (None, "nameless text"), (7, "two words"), (8, "Two  words")]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(table(DOCUMENT_SCHEMA, *rows))
    ).collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        rows[i] for i in (0, 3, 5, 8, 9, 10)
    )
    assert_input_columns_preserved(deduplicated)


def test_empty_input_has_no_duplicate_classes(table):
    assert find_duplicate_classes(table(DOCUMENT_SCHEMA)).collect() == []
