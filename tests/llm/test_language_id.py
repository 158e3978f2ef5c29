from collections import Counter

import numpy as np
import pytest

from riskloom.llm.kneser_ney import (
    ALPHABET_SIZE,
    extract_char_ngrams,
    fit_kneser_ney,
    ngram_probabilities,
)
from riskloom.llm.language_id import fit_language_models
from riskloom.llm.queries import language_predictions, read_documents
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_input_columns_preserved,
    collect_by_id,
    random_text,
    with_colliding_columns,
)

LABELLED_SCHEMA = "text string, lang string"
LETTERS = {"aa": "aaabbcdde", "bb": "abcdeeeee", "cc": "абвгд"}


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (sum(n == frequency for n in counts.values()) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        (discounted_count + discount * len(successor_counts) * backoff_prob)
        / sum(successor_counts)
        if successor_counts
        else backoff_prob
    )


def to_codepoint_array(ngrams):
    return np.array(
        [[ord(character) for character in ngram] for ngram in ngrams], np.uint32
    )


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (random_text(seed, 40, letters), lang)
        for lang, letters in LETTERS.items()
        for seed in range(200)
    ]
    edge_case_rows = [
        (None, "aa"),
        ("", "zz"),
        ("123", "zz"),
        ("no label", None),
        rows[0],
    ]
    return fit_language_models(
        spark.createDataFrame(rows + edge_case_rows, LABELLED_SCHEMA)
    )


def test_probabilities_match_reference_and_sum_to_one():
    text = random_text(1, 200, "abcde")
    ngrams = extract_char_ngrams([f"** {text.upper()}, 12"], 3)
    padded = f"  {text} "
    model = fit_kneser_ney(ngrams.rows, np.bincount(ngrams.places))
    counts = Counter(padded[start : start + 3] for start in range(len(padded) - 2))
    query_ngrams = [*counts, "zzz", "zab", "abz", "z a"]
    assert ngram_probabilities([model], to_codepoint_array(query_ngrams))[
        0
    ] == pytest.approx([reference_probability(counts, ngram) for ngram in query_ngrams])
    assert ngram_probabilities(
        [model],
        to_codepoint_array(f"ab{chr(codepoint)}" for codepoint in range(ALPHABET_SIZE)),
    ).sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_languages(table, models):
    test_rows = [
        (random_text(seed, 40, letters), lang)
        for lang, letters in LETTERS.items()
        for seed in range(1000, 1050)
    ]
    predictions = models.predict(
        table(LABELLED_SCHEMA, *test_rows, (random_text(1, 40, "uvwxyz"), "foreign"))
    ).collect()
    known_lang_rows = [row for row in predictions if row.lang != "foreign"]
    assert models.languages == ("aa", "bb", "cc")
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in known_lang_rows
    )
    assert np.mean([row.rejected for row in known_lang_rows]) < 0.1
    assert [
        (row.rejected, row.lang_pred in LETTERS)
        for row in predictions
        if row.lang == "foreign"
    ] == [(True, True)]


def test_handles_edge_case_rows(table, models):
    long_text = f"{random_text(1, 2000, LETTERS['aa'])} {random_text(2, 300_000, LETTERS['cc'])}"
    docs_df = table(
        DOCUMENT_SCHEMA,
        (1, None),
        (2, ""),
        (3, "12 + 34 € 😀"),
        (4, long_text),
        (None, "д"),
        (None, "д"),
    )
    predictions = models.predict(
        with_colliding_columns(docs_df).selectExpr("*", "'old' AS score")
    ).collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:3]] == [
        ("und", 0.0, True)
    ] * 3
    assert [row.lang_pred for row in predictions[3:]] == ["cc"] * 3
    assert_input_columns_preserved(predictions)
    assert models.predict(table(DOCUMENT_SCHEMA)).collect() == []


def test_fits_every_language_with_ties_and_small_limits(table):
    models = fit_language_models(
        table(LABELLED_SCHEMA, ("same words", "b"), ("same words", "a")),
        sample_bytes=1,
        max_ngrams=8,
    )
    assert models.predict(table(DOCUMENT_SCHEMA, (1, "same"))).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)


def test_predicts_undetermined_without_training_labels(table):
    assert (
        fit_language_models(table(LABELLED_SCHEMA))
        .predict(table(DOCUMENT_SCHEMA, (1, "word")))
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_corpus(spark, data_dir):
    labels = collect_by_id(read_documents(spark, data_dir).select("doc_id", "lang"))
    held_out = language_predictions(spark, data_dir).filter("held_out").collect()
    assert len(held_out) > len(labels) / 5
    assert (
        np.mean([row.lang_pred == labels[row.doc_id].lang for row in held_out]) > 0.97
    )
