import math
import random
from collections import Counter

import pytest

from riskloom.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from tests.llm.support import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    assert_input_columns_preserved,
    with_colliding_columns,
)


def corpus():
    rng = random.Random(1)
    doc_counts = {"B": 4, "a": 300, "b": 12, "é": 90, None: 60}
    sources = [source for source, n_docs in doc_counts.items() for _ in range(n_docs)]
    return [
        (doc_id, "word " * rng.randint(1, 200), source)
        for doc_id, source in enumerate(sources)
    ]


def redistribute_capped_shares(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name]
            for name, share in shares.items()
            if share > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_planned_source_sizes_are_within_one_document_of_targets(table):
    plan = plan_mix(
        table(DOCUMENT_WITH_SOURCE_SCHEMA, *corpus()), cyclic_weights((5, 2, 1))
    ).collect()
    sizes = Counter()
    for _, text, source in corpus():
        sizes[source] += len(text.split())
    targets = redistribute_capped_shares(
        sizes, {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    )
    assert targets["B"] == 3 * sizes["B"] and len(plan) == len(corpus())
    for source, target in targets.items():
        source_rows, rate = [
            row for row in plan if row.source == source
        ], target / sizes[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= 200


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(table, as_if_large):
    def collect_mix(docs, seed):
        return sorted(
            mix_sources(docs, named_weights({"a": 1, "é": 1}), seed=seed)
            .select("doc_id", "copy", "source")
            .collect()
        )

    baseline = collect_mix(table(DOCUMENT_WITH_SOURCE_SCHEMA, *corpus()), 1)
    assert {row.source for row in baseline} == {"a", "é"} and len(set(baseline)) == len(
        baseline
    )
    assert (
        baseline
        == collect_mix(
            table(DOCUMENT_WITH_SOURCE_SCHEMA, *corpus()[::-1]).repartition(5), 1
        )
        != collect_mix(table(DOCUMENT_WITH_SOURCE_SCHEMA, *corpus()), 2)
    )


def test_handles_edge_case_rows(table):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, "w " * 300_000, "y"),
        (3, None, "x"),
        (4, " ", "z"),
    ]
    docs = with_colliding_columns(table(DOCUMENT_WITH_SOURCE_SCHEMA, *rows)).selectExpr(
        "*", "'old' AS copy"
    )
    mixed = mix_sources(docs, cyclic_weights((1,)), share=5.0).collect()
    assert Counter((*row[:3], row.copy) for row in mixed) == Counter(
        (*row, copy) for row in rows[:4] for copy in (1, 2, 3)
    )
    assert_input_columns_preserved(mixed)
    assert (
        mix_sources(table(DOCUMENT_WITH_SOURCE_SCHEMA), cyclic_weights((1,))).collect()
        == []
    )
