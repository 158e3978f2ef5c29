"""Shared document helpers: document keys, tokenization, and joining per-document decisions back to the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.spread import N_ROWS, lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of the text."""
    return F.unhex(F.md5(text))


def document_key(*extra_columns: str) -> Column:
    """Build a key that identifies documents even when ids are null or duplicated.

    The key combines the id with a hash of the text and ``extra_columns``. Rows that match on all of these are treated
    as one document and get the same decisions.
    """
    parts = [
        part
        for name in ("text", *extra_columns)
        for part in (F.col(name).isNull(), F.col(name))
    ]
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64(*parts).alias("content")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_document_key(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each document into a ``row`` struct to avoid column name collisions, and add its key as ``doc``."""
    return docs.select(F.struct("*").alias("row"), key.alias("doc"))


def join_decisions(
    docs: DataFrame, decisions: DataFrame, key: Column, width: str = "1"
) -> DataFrame:
    """Join ``decisions`` to the output of ``with_document_key``. Texts are not shuffled if ``decisions`` is small."""
    return lookup_join(with_document_key(docs, key), decisions, "doc", width=width)


def exclude_documents(docs: DataFrame, exclusions: DataFrame, key: Column) -> DataFrame:
    """Return the documents whose key is not in the ``doc`` column of ``exclusions`` (an anti join)."""
    excluded_keys = exclusions.groupBy("doc").agg(F.count("*").alias(N_ROWS))
    return (
        join_decisions(docs, excluded_keys, key)
        .filter(F.col(N_ROWS).isNull())
        .select("row.*")
    )
