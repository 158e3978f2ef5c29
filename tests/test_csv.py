"""Tests for CSV parsing and I/O. All lines and files are synthetic, and many are deliberately malformed."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from riskloom.plans import ingestion, scoring
from riskloom.sources.csv_files import (
    read_csv,
    read_large_csv,
    read_submission,
    write_csv,
)
from riskloom.sources.csv_lines import validate_lines
from riskloom.sources.schemas import SOURCE_SCHEMAS
from riskloom.sources.tables import read_stored, read_table
from tests.support import EDGE_CASE_LEVELS, NAN, rows

VALID_LINES = {
    "1,plain,2,3.5": (1, "plain", 2, 3.5),
    '"1","a, ""b""","-2",".5e1"': (1, 'a, "b"', -2, 5.0),
    "+1, padded ,007,4.": (1, " padded ", 7, 4.0),
    '1,"",,NaN': (1, None, None, None),
    '1,NaN,"NaN",': (1, None, None, None),
    '1,"two\nlines",2,-0': (1, "two\nlines", 2, 0.0),
    '1,"""",9223372036854775807,1e308': (1, '"', 2**63 - 1, 1e308),
    '1,"' + 'x"",' * 50_000 + '",2,3': (1, 'x",' * 50_000, 2, 3.0),
}
INVALID_LINES = {
    "": "empty line",
    "1,a,2": "too few fields",
    "1,a,2,3,": "too many fields",
    '1,"open,2,3': "broken quoting",
    '1,"closed"early,2,3': "broken quoting",
    '1,bare"quote,2,3': "broken quoting",
    ",a,2,3": "missing id",
    "NaN,a,2,3": "missing id",
    "x1,a,2,3": "bad number in id",
    "ID,name,n,x": "bad number in id",
    "1,a,2.0,3": "bad number in n",
    "1,a, 2,3": "bad number in n",
    "1,a,9223372036854775808,3": "bad number in n",
    "1,a,٢,3": "bad number in n",
    "1,a,2,1e999": "bad number in x",
    "1,a,2,Infinity": "bad number in x",
    "1,a,2,nan": "bad number in x",
    "1,a,2,1.0d": "bad number in x",
    "1,a,2,3\n": "bad number in x",
}


def test_validate_lines_enforces_types_and_reports_rejection_reasons(table):
    lines = table("line string", *zip(["id,name,n,x", *VALID_LINES, *INVALID_LINES]))
    validated = validate_lines(
        lines,
        "line",
        StructType.fromDDL("id long, name string, n long, x double"),
        "id",
    ).collect()
    assert {
        row.line: (row.id, row["name"], row.n, row.x)
        for row in validated
        if row.reason is None
    } == VALID_LINES
    assert {row.line: row.reason for row in validated if row.reason} == INVALID_LINES


def test_valid_quarantined_and_header_counts_reconcile_with_input(
    spark, data_dir, tmp_path
):
    valid_df = ingestion.ingest_application_csv(spark, data_dir, str(tmp_path))
    quarantine_df = read_stored(spark, tmp_path, "quarantine")
    lines_df = read_table(spark, data_dir, "application_csv_lines")
    headers_df = lines_df.filter(
        lines_df.line_text == ",".join(ingestion.APPLICATION_SCHEMA.names)
    )
    assert (
        valid_df.count() + quarantine_df.count() + headers_df.count()
        == lines_df.count()
    )
    assert rows(
        ingestion.rejected_line_reasons(spark, data_dir).drop("first_line_id")
    ) == rows(quarantine_df.groupBy("file_name", "reason").count())


def test_csv_round_trip_preserves_text_and_numbers(spark, table, tmp_path):
    texts = [*EDGE_CASE_LEVELS, None, '"', '""', "\\", 'end\\"', "#hash", "null"]
    texts += ["a\r\nb", "a\rb", "\n", "\t pad ", "x" * 20_000]
    df = table(
        "s string, i long, d double",
        *((text, 2**62 + i, 0.1 * i or NAN) for i, text in enumerate(texts)),
    )
    loaded_df = read_csv(spark, write_csv(df, str(tmp_path), "file"), df.schema)
    assert sorted(map(tuple, loaded_df.collect()), key=lambda row: row[1]) == [
        (text or None, 2**62 + i, 0.1 * i or None) for i, text in enumerate(texts)
    ]


def test_read_csv_handles_crlf_and_infers_schema(spark, tmp_path):
    (tmp_path / "file.csv").write_bytes(
        b'id,x,name\r\n1,NaN,plain\r\n2,1.5,"a\r\nb"\r\n3,,\r\n'
    )
    loaded_df = read_csv(spark, str(tmp_path / "file.csv"))
    assert loaded_df.dtypes == [("id", "int"), ("x", "double"), ("name", "string")]
    assert rows(loaded_df) == [(1, None, "plain"), (2, 1.5, "a\nb"), (3, None, None)]


@pytest.mark.parametrize(
    "text",
    ["id,other\n1,2\n", "x,id\n1,2\n", "id\n1\n", "id,x\n1,two\n", "id,x\n1,2,3\n"],
)
def test_read_csv_rejects_invalid_header_or_record(spark, tmp_path, text):
    (tmp_path / "file.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path / "file.csv"), StructType.fromDDL("id long, x double")
        ).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_large_csv_preserves_multiline_records_across_partitions(
    spark, tmp_path, line_end
):
    texts = [
        "plain",
        'say "a"\nand "b"',
        "a\r\nb",
        "\n\n",
        "id,text\nid,text\nid,text",
        "é😀,\n" * 300,
        "#x",
        '"',
    ]
    records = list(enumerate(texts * 10))
    with open(tmp_path / "file.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("id", "text"), *records])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert (
            spark.read.text(str(tmp_path / "file.csv"))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 20
        )
        assert (
            rows(
                read_large_csv(
                    spark,
                    str(tmp_path / "file.csv"),
                    StructType.fromDDL("id long, text string"),
                )
            )
            == records
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "text",
    ["ID,x\n1,2\n", "1,2\nid,x\n", 'id,x\n1,"2\n', "id,x\n1,two\n", "id,x\n1,2,3\n"],
)
def test_read_large_csv_rejects_invalid_header_quoting_or_record(spark, tmp_path, text):
    (tmp_path / "file.csv").write_text(text)
    with pytest.raises(Exception, match="need the header|MALFORMED"):
        read_large_csv(
            spark, str(tmp_path / "file.csv"), StructType.fromDDL("id long, x double")
        ).collect()


def test_source_ingestion_preserves_data_and_is_idempotent(
    spark, damaged_data_dir, tmp_path
):
    expected = {}
    for name, schema in SOURCE_SCHEMAS.items():
        records = [
            list(record.values())
            for record in pq.read_table(
                f"{damaged_data_dir}/{name}.parquet"
            ).to_pylist()
        ]
        with open(tmp_path / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            lines = [
                ["NaN" if value != value else value for value in record]
                for record in records
            ]
            csv.writer(file).writerows([schema.names, *lines])
        expected[name] = [
            tuple(None if value == "" or value != value else value for value in row)
            for row in records
        ]

    ingestion.load_source_csv_files(spark, str(tmp_path), str(tmp_path / "data"))
    report = ingestion.load_source_csv_files(
        spark, str(tmp_path), str(tmp_path / "data")
    ).collect()
    for name, records in expected.items():
        stored_rows = map(
            tuple, read_table(spark, str(tmp_path / "data"), name).collect()
        )
        assert sorted(stored_rows, key=repr) == sorted(records, key=repr)
    assert len(report) == sum(map(len, SOURCE_SCHEMAS.values()))
    for name, column, _, *counts in report:
        values = [
            record[SOURCE_SCHEMAS[name].names.index(column)]
            for record in expected[name]
        ]
        assert counts == [len(values), values.count(None), len(set(values) - {None})]


def test_data_dictionary_is_read_as_latin_1_and_keeps_latest_entry(spark, tmp_path):
    text = ',Table,Row,Description,Special\n9,t,a,"m², ""new""\nline",\n2,t,a,old,gone\n3,t,a , padded ,§\n'
    (tmp_path / "columns.csv").write_bytes(text.encode("latin-1"))
    assert rows(
        ingestion.load_data_dictionary(spark, str(tmp_path / "columns.csv"))
    ) == [
        ("t", "a", 'm², "new"\nline', None),
        ("t", "a ", " padded ", "§"),
    ]


def test_blending_joins_on_applicant_and_preserves_precision(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"sk_id_curr,target\n1,{1 / 3}\n2,\n3,0.5\n")
    (tmp_path / "b.csv").write_text("sk_id_curr,target\n4,0.5\n2,0.5\n1,0.1\n")
    blended_df = scoring.blend_score_files(
        spark, str(tmp_path / "a.csv"), str(tmp_path / "b.csv"), str(tmp_path)
    )
    assert rows(blended_df) == [
        (1, 1 / 3, 0.1, (1 / 3 + 0.1) / 2),
        (2, None, 0.5, None),
    ]
    assert rows(read_submission(spark, str(tmp_path / "submission"))) == rows(
        blended_df.select("sk_id_curr", "target")
    )
