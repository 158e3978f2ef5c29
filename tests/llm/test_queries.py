"""Compare the corpus queries with reference SQL, using the documents table plus edge-case rows."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries, queries_sql
from tests.llm.support import collect_by_id
from tests.support import assert_same_rows

# Synthetic test data; the token is not a real credential.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\r\n",
    "É É a A a A a A a A",
    f'😀 token = "{"0f" * 16}"',
]


@pytest.fixture(scope="module")
def corpus_dir(small_data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = pa.table(
        {"doc_id": range(-len(EDGE_CASE_TEXTS), 0), "text": EDGE_CASE_TEXTS}
    )
    documents = pa.concat_tables(
        [pq.read_table(f"{small_data_dir}/documents.parquet"), edge_cases],
        promote_options="permissive",
    )
    pq.write_table(documents, output_dir / "documents.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries_sql.TEXT_STATISTICS),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
        (queries.source_mix, queries_sql.SOURCE_SIZES),
        (queries.secret_findings, queries_sql.SECRET_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    documents = pq.read_table(f"{corpus_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in documents["doc_id"].to_pylist()
    ]
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        connection.register(
            "folds", pa.table({"doc_id": documents["doc_id"], "held_out": held_out})
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(
        query(spark, corpus_dir).select(*expected.column_names).toArrow(), expected
    )


def test_secret_findings_include_spans_and_sha256(spark, corpus_dir):
    findings = collect_by_id(queries.secret_findings(spark, corpus_dir))
    for doc_id, spans in ((-1, "assign:2:43,hex:11:43"), (-5, "")):
        assert (findings[doc_id].spans, findings[doc_id].base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
