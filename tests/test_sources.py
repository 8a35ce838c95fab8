"""Readers: JSON envelopes, positional CSV and document JSON text."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from oracle import spark_rows
from wardflow.__main__ import job_names, main
from wardflow.functions.doctypes import to_document_types
from wardflow.sources.json_records import read_note_records, read_records
from wardflow.sources.tables_io import read_csv

# Made-up note records: an absent iserror, an explicit null, an escaped accent.
NOTES = [
    {"subject_id": 1, "hadm_id": 10, "category": "ECG", "text": "café"},
    {"subject_id": 2, "hadm_id": None, "iserror": None, "chartdate": "2101-01-02"},
    {"subject_id": 3, "iserror": 1, "charttime": "2101-01-02 03:04:05", "text": "x"},
]


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


@pytest.fixture(scope="module")
def envelope_files():
    folder = tempfile.mkdtemp(prefix="wardflow-envelopes-")
    bodies = [json.dumps(n) for n in NOTES]
    return {
        "array": _write(folder + "/array", "a.json", "[" + ",\n".join(bodies) + "]"),
        "wrapped": _write(folder + "/wrapped", "w.json", '[{"jsonb_agg": [' + ",".join(bodies) + "]}]"),
        "object": _write(
            folder + "/object", "o.json", "{" + ",".join(f'"{i + 1}": {b}' for i, b in enumerate(bodies)) + "}"
        ),
        "lines": _write(folder + "/lines", "l.jsonl", "\n".join(bodies) + "\n"),
    }


def test_all_envelopes_give_identical_rows(spark, envelope_files):
    results = {e: sorted(spark_rows(read_note_records(spark, p, e)), key=repr) for e, p in envelope_files.items()}
    first = results["lines"]
    assert all(rows == first for rows in results.values())
    by_subject = {r[1]: r for r in first}
    assert [r[0] for r in sorted(first)] == [1, 2, 3]
    assert by_subject[1][9] == 0 and by_subject[1][10] == "café"
    assert by_subject[2][9] is None and by_subject[2][10] == ""
    assert by_subject[3][9] == 1


def test_record_order_gives_the_ids(spark, envelope_files):
    ids = {r["doc_id"]: json.loads(r["body"])["subject_id"] for r in read_records(spark, envelope_files["object"], "object").collect()}
    assert ids == {1: 1, 2: 2, 3: 3}


@pytest.mark.parametrize("envelope", ["array", "wrapped", "object", "lines"])
def test_malformed_input_fails(spark, envelope):
    folder = tempfile.mkdtemp(prefix="wardflow-bad-")
    path = _write(folder, "bad.json", '[{"subject_id": 1,, }')
    with pytest.raises(Exception):
        read_note_records(spark, path, envelope).collect()


def test_csv_binds_by_position_and_keeps_awkward_values(spark):
    folder = tempfile.mkdtemp(prefix="wardflow-csv-")
    # Made-up rows: a damaged header, a time without seconds, quoted commas, a semicolon,
    # a backslash and a line break inside a value.
    text = (
        'prose glued to the header,x,y,z,a,b,c,d,e,f,g\n'
        '1,2,3,2101-01-02,2101-01-02 1:45:00,,"Radiology","a ""quoted"", value; \\ with\na break",7,,text\n'
    )
    path = _write(folder, "notes.csv", text)
    row = read_csv(spark, "noteevents", path).collect()[0]
    assert row["row_id"] == 1 and row["hadm_id"] == 3
    assert row["description"] == 'a "quoted", value; \\ with\na break'
    assert str(row["charttime"]) == "2101-01-02 01:45:00"
    assert row["storetime"] is None and row["iserror"] is None
    bad = _write(folder + "/bad", "bad.csv", "h\nnot-a-number,2,3,,,,,,,,\n")
    with pytest.raises(Exception):
        read_csv(spark, "noteevents", bad).collect()


def test_document_types(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2101-01-02 03:04:05' AS a, TIMESTAMP_NTZ'2101-01-02 03:04:05.5' AS b, "
        "DATE'2101-01-02' AS c, CAST(1.5 AS DECIMAL(10,4)) AS d, "
        "array(named_struct('t', TIMESTAMP_NTZ'2101-01-02 00:00:00', 'l', CAST(2 AS DECIMAL(10,4)))) AS e"
    )
    row = to_document_types(df).collect()[0]
    assert row["a"] == "2101-01-02T03:04:05"
    assert row["b"] == "2101-01-02T03:04:05.500000"
    assert row["c"] == "2101-01-02"
    assert row["d"] == 1.5
    assert row["e"][0]["t"] == "2101-01-02T00:00:00" and row["e"][0]["l"] == 2.0


def test_command_line_writes_a_job_result(spark, sf001):
    assert "top_diagnoses" in job_names() and "validate_migration" in job_names()
    out = os.path.join(tempfile.mkdtemp(prefix="wardflow-cli-"), "top")
    main(["top_diagnoses", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 5
