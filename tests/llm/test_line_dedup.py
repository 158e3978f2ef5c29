import random
from collections import Counter
from os.path import commonprefix

import pytest

from riskloom.llm import suffix_array as suffix_arrays
from riskloom.llm.line_dedup import delete_repeated_runs, line_dedup_report
from riskloom.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_input_columns_preserved,
    collect_by_id,
    random_text,
    split_words,
    with_colliding_columns,
)


def brute_force_line_dedup(texts, min_lines, min_chars):
    seen, results = set(), []
    doc_frequencies = Counter(line for text in texts for line in set(text.split("\n")))
    boilerplate = {
        line
        for line, n in doc_frequencies.items()
        if n > 1 and len(split_words(line)) > 1
    }
    for text in texts:
        lines = text.split("\n")
        line_numbers, duplicate_indices = [
            line_number for line_number, line in enumerate(lines) if split_words(line)
        ], set()
        for start in range(len(line_numbers)):
            for end in range(start + 1, len(line_numbers) + 1):
                run = tuple(
                    lines[line_number] for line_number in line_numbers[start:end]
                )
                if run in seen and (
                    len(run) >= min_lines
                    or sum(map(len, run)) >= min_chars
                    or boilerplate & set(run)
                ):
                    duplicate_indices.update(range(start, end))
                seen.add(run)
        deleted_line_numbers = {
            n
            for i in duplicate_indices
            for n in range(
                line_numbers[i],
                (
                    line_numbers[i + 1]
                    if i + 1 in duplicate_indices
                    else line_numbers[i] + 1
                ),
            )
        }
        results.append(
            "\n".join(
                line
                for line_number, line in enumerate(lines)
                if line_number not in deleted_line_numbers
            )
        )
    return results


def test_suffix_array_and_lcp_match_naive_sort(table):
    rng = random.Random(3)
    base = "".join(rng.choices("ab", k=30))
    sequences = [
        base,
        base,
        base[:21] + "c" + base[22:],
        base[5:],
        "a" * 19,
        "ab" * 8 + "_" + "ab" * 4,
        "c",
    ]
    symbols = [
        (doc_id, 0, position, symbol)
        for doc_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
        if symbol != "_"
    ]
    sorted_suffixes = sorted(
        (sequences[doc_id][position:].split("_")[0], doc_id, position)
        for doc_id, _, position, _ in symbols
    )
    expected = [
        (
            rank,
            doc_id,
            position,
            len(commonprefix([suffix, sorted_suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, doc_id, position) in enumerate(sorted_suffixes)
    ]
    actual_df = build_suffix_array(
        table("doc long, version long, position int, symbol string", *symbols)
    )
    assert (
        sorted(actual_df.select("rank", "doc", "position", "lcp").collect()) == expected
    )


@pytest.mark.parametrize("min_lines, min_chars", [(3, 50), (1, 1)])
def test_deleted_runs_match_brute_force(
    table, monkeypatch, as_if_large, min_lines, min_chars
):
    monkeypatch.setattr(suffix_arrays, "MIN_BLOCK", 7)
    rng = random.Random(5)
    line_pool = ["a", "b", "c", "", " ", "x" * 30, "y" * 25, "é" * 50]
    texts = [
        "\n".join(rng.choices([*line_pool, f"own {doc_id}"], k=rng.randint(1, 8)))
        for doc_id in range(80)
    ]
    actual = collect_by_id(
        line_dedup_report(
            table(DOCUMENT_SCHEMA, *enumerate(texts)), min_lines, min_chars
        )
    )
    assert [actual[doc_id].text for doc_id in range(80)] == brute_force_line_dedup(
        texts, min_lines, min_chars
    )


def test_keeps_short_boilerplate_lines_only_in_first_document(table):
    footer = "Share this page with a friend."
    texts = [
        f"start {doc_id}\n{footer}\nmiddle {doc_id}\n版权所有\nend {doc_id}\nYes"
        for doc_id in range(40)
    ]
    texts += [
        "Read more\nfirst\nRead more",
        "second\nRead more",
        "my refrain\nverse\nmy refrain",
    ]
    expected = [
        texts[0],
        *(
            f"start {doc_id}\nmiddle {doc_id}\nend {doc_id}\nYes"
            for doc_id in range(1, 40)
        ),
    ]
    expected += ["Read more\nfirst", "second", texts[-1]]
    deduplicated_df = delete_repeated_runs(
        table(DOCUMENT_SCHEMA, *enumerate(texts), (42, texts[-1]), (43, footer))
    )
    assert sorted(deduplicated_df.collect()) == [*enumerate(expected), (42, texts[-1])]


def test_short_shared_runs_match_brute_force(table, as_if_large):
    rng = random.Random(7)
    line_pool = ["", *"abcdef", *(f"link {i}" for i in range(12))]
    texts = [
        "\n".join(rng.choices(line_pool + [f"own {doc_id}"] * 8, k=rng.randint(1, 8)))
        for doc_id in range(80)
    ]
    actual = collect_by_id(line_dedup_report(table(DOCUMENT_SCHEMA, *enumerate(texts))))
    assert [actual[doc_id].text for doc_id in range(80)] == brute_force_line_dedup(
        texts, 3, 50
    )


def test_handles_edge_case_rows(table):
    passage = random_text(1, 60)
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    rows = [
        (1, None),
        (2, ""),
        (3, f"own\n{passage}"),
        (3, f"own\n{passage}"),
        (4, f"\n{passage}\n"),
    ]
    rows += [
        (None, f"{passage}\nnameless"),
        (5, f"{long_text}\n{passage}\nend"),
        (5, "same id"),
    ]
    actual = delete_repeated_runs(
        with_colliding_columns(table(DOCUMENT_SCHEMA, *rows))
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        [*rows[:4], (None, "nameless"), (5, f"{long_text}\nend"), rows[-1]]
    )
    assert_input_columns_preserved(actual)


def test_deduplicates_long_run_of_identical_lines(table):
    (actual,) = line_dedup_report(
        table(DOCUMENT_SCHEMA, (1, "again\n" * 10_000))
    ).collect()
    assert actual == (1, "again\n", 9999, 9999, [(1, 10_000)])


def test_report_lists_maximal_runs(table):
    actual = collect_by_id(
        line_dedup_report(
            table(DOCUMENT_SCHEMA, (1, "a\nb\nc\nd"), (2, "new\na\nb\n\nc\nd\nlast\na"))
        )
    )
    assert actual[1] == (1, "a\nb\nc\nd", 0, 4, [])
    assert actual[2] == (2, "new\nlast\na", 5, 4, [(1, 6)])


def test_handles_empty_input(table):
    assert line_dedup_report(table(DOCUMENT_SCHEMA)).collect() == []
