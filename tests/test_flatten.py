"""Flattening incoming records: reference SQL, code repair, defaults and dense ids."""

from __future__ import annotations

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same, connect, spark_rows
from wardflow import jobs
from wardflow.functions.codes import repair_codes
from wardflow.functions.rowids import with_dense_ids
from wardflow.operators import flatten
from wardflow.operators import flatten_sql as fsql

CASES = [
    (jobs.normalize_icd9_codes, fsql.NORMALIZE_ICD9_CODES_SQL),
    (jobs.flatten_patient_records, fsql.FLATTEN_PATIENT_RECORDS_SQL),
    (jobs.flatten_note_records, fsql.FLATTEN_NOTE_RECORDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), connect(folder), sql)


def test_code_repair_is_a_lookup_not_padding(spark):
    crosswalk = spark.createDataFrame([("79", "0079"), ("866", "00866")], "raw_code string, icd9_code string")
    raw = spark.createDataFrame(
        [(1, "79"), (2, " 866\t"), (3, "1762"), (4, "V3000"), (5, None), (6, "401.9"), (7, "\n79 ")],
        "k int, raw string",
    )
    repaired = {r["k"]: r["icd9_code"] for r in repair_codes(raw, "raw", crosswalk).collect()}
    assert repaired == {1: "0079", 2: "00866", 3: "1762", 4: "V3000", 5: None, 6: "401.9", 7: "0079"}


def _records(spark, bodies):
    return spark.createDataFrame([(i + 1, json.dumps(b)) for i, b in enumerate(bodies)], "doc_id bigint, body string")


def test_absent_keys_default_and_explicit_nulls_stay_null(spark):
    crosswalk = spark.createDataFrame([("79", "0079")], "raw_code string, icd9_code string")
    # Made-up patient records for the test.
    patients = _records(
        spark,
        [
            {"subject_id": 1, "gender": "F", "admissions": [{"hadm_id": 11, "hospital_expire_flag": None,
                "icustays": [{"icustay_id": 111, "intime": "2100-01-01 10:00:00", "los": 1.23456}],
                "diagnoses_icd": [{"seq_num": 1, "icd9_code": 79}, {"seq_num": 2, "icd9_code": None}, {"seq_num": 3}]}]},
            {"subject_id": 2, "expire_flag": None, "dob": "2050-02-03T04:05:06", "admissions": None},
            {"subject_id": 3, "expire_flag": 1, "admissions": [{"hadm_id": 31, "icustays": None}, {"hadm_id": 32}]},
        ],
    )
    flat = flatten.flatten_patients(patients, crosswalk)
    p = {r["subject_id"]: r for r in flat.patients.collect()}
    assert (p[1]["expire_flag"], p[2]["expire_flag"], p[3]["expire_flag"]) == (0, None, 1)
    assert str(p[2]["dob"]) == "2050-02-03 04:05:06"
    a = {r["hadm_id"]: r for r in flat.admissions.collect()}
    assert sorted(a) == [11, 31, 32]
    assert (a[11]["hospital_expire_flag"], a[11]["has_chartevents_data"]) == (None, 0)
    assert [r["row_id"] for r in flat.admissions.orderBy("row_id").collect()] == [1, 2, 3]
    stays = flat.icustays.collect()
    assert len(stays) == 1 and stays[0]["subject_id"] == 1 and stays[0]["hadm_id"] == 11
    assert str(stays[0]["los"]) == "1.2346"
    dx = [(r["row_id"], r["seq_num"], r["icd9_code"]) for r in flat.diagnoses_icd.orderBy("row_id").collect()]
    assert dx == [(1, 1, "0079"), (2, 2, None), (3, 3, None)]


def test_note_defaults(spark):
    # Made-up note records for the test.
    notes = _records(
        spark,
        [
            {"subject_id": 5, "hadm_id": 50, "chartdate": "2101-05-06", "charttime": "2101-05-06T07:08:09"},
            {"subject_id": 6, "iserror": None, "text": None},
            {"subject_id": 7, "iserror": 1, "text": "x"},
        ],
    )
    rows = {r["subject_id"]: r for r in flatten.flatten_notes(notes).collect()}
    assert (rows[5]["iserror"], rows[5]["text"]) == (0, "")
    assert (rows[6]["iserror"], rows[6]["text"]) == (None, None)
    assert (rows[7]["iserror"], rows[7]["text"], rows[7]["row_id"]) == (1, "x", 3)
    assert str(rows[5]["charttime"]) == "2101-05-06 07:08:09"


def test_malformed_record_fails(spark):
    bad = spark.createDataFrame([(1, '{"subject_id": 1'), (2, "[1, 2]")], "doc_id bigint, body string")
    with pytest.raises(Exception):
        flatten.flatten_notes(bad).collect()


def test_dense_ids_equal_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("j"))
    ids = with_dense_ids(df.repartition(13), ["k", "j"], first_id=100, partitions=7)
    brute = df.withColumn("want", F.row_number().over(Window.orderBy("k", "j")) + 99)
    joined = ids.join(brute, ["k", "j"])
    assert joined.filter(F.col("row_id") != F.col("want")).count() == 0
    assert spark_rows(ids.agg(F.min("row_id"), F.max("row_id"), F.countDistinct("row_id"))) == [(100, 5099, 5000)]


@settings(max_examples=6, deadline=None)
@given(
    keys=st.lists(st.integers(min_value=-50, max_value=50), min_size=0, max_size=40, unique=True),
    partitions=st.integers(min_value=1, max_value=5),
    first=st.integers(min_value=1, max_value=1000),
)
def test_dense_ids_follow_the_order_for_any_input(spark, keys, partitions, first):
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(3)
    got = sorted((r["k"], r["row_id"]) for r in with_dense_ids(df, ["k"], first_id=first, partitions=partitions).collect())
    assert got == [(k, first + i) for i, k in enumerate(sorted(keys))]


_CODES = st.text(alphabet="0123456789VE. \t\n", max_size=7)


@settings(max_examples=6, deadline=None)
@given(raws=st.lists(st.one_of(st.none(), _CODES), max_size=10))
def test_code_repair_matches_a_plain_lookup(spark, raws):
    table = {"79": "0079", "866": "00866", "V30": "V3000"}
    crosswalk = spark.createDataFrame(list(table.items()), "raw_code string, icd9_code string")
    raw = spark.createDataFrame(list(enumerate(raws)), "k int, raw string")
    got = {r["k"]: r["icd9_code"] for r in repair_codes(raw, "raw", crosswalk).collect()}
    want = {k: (None if v is None else table.get(v.strip(" \t\n"), v.strip(" \t\n"))) for k, v in enumerate(raws)}
    assert got == want


# The records below are made up, and damaged on purpose.


@pytest.mark.parametrize("table", ["patients", "admissions", "icustays", "diagnoses_icd"])
@pytest.mark.parametrize("body", ['{"subject_id": 1, "admissions": [{"hadm_id": 2', '{"subject_id": 1, "dob": "soon", "admissions": []}'])
def test_damaged_record_fails_every_table_that_reads_it(spark, table, body):
    records = spark.createDataFrame([(1, body)], "doc_id bigint, body string")
    crosswalk = spark.createDataFrame([], "raw_code string, icd9_code string")
    parsed = getattr(flatten.parse_patient_records(records, crosswalk), table)
    if "soon" in body and table != "patients":
        assert parsed.count() == 0  # the birth date belongs to the patient row alone
    else:
        with pytest.raises(Exception, match="malformed patient record|does not parse"):
            parsed.collect()


def test_whole_number_codes_lose_their_zero_fraction(spark):
    body = '{"subject_id": 1, "admissions": [{"hadm_id": 2, "diagnoses_icd": [{"seq_num": 1, "icd9_code": 79.0}, {"seq_num": 2, "icd9_code": "401.0"}]}]}'
    records = spark.createDataFrame([(1, body)], "doc_id bigint, body string")
    crosswalk = spark.createDataFrame([("79", "0079")], "raw_code string, icd9_code string")
    codes = flatten.parse_patient_records(records, crosswalk).diagnoses_icd.orderBy("seq_num").select("icd9_code")
    assert [r[0] for r in codes.collect()] == ["0079", "401.0"]
