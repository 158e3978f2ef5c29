"""Helpers for building small test corpora. All text here and in the tests is synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"
DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators also use internally.
COLLIDING_COLUMN_NAMES = (
    "row",
    "doc",
    "n_rows",
    "_salt",
    "size",
    "rank",
    "runs",
    "node",
    "original",
    "host",
    "kept",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def random_text(seed, n_words, letters="abcdefghijklmnop"):
    """Generate random words. In practice, texts from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_colliding_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    )


def assert_input_columns_preserved(rows):
    assert rows
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMN_NAMES)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}
