"""Loads, appends, updates and stores, checked against brute-force expectations."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, connect, spark_rows
from wardflow import jobs, schemas
from wardflow.operators import flatten, mutate
from wardflow.operators.nest_sql import NOTE_DOCUMENTS_SQL
from wardflow.plans import ingest
from wardflow.plans import ingest_sql as isql
from wardflow.sources import tables_io
from wardflow.sources import documents_sql as docsql
from wardflow.sources import tables_io_sql as tsql
from wardflow.tables import read_incoming, read_tables


def _folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _table_rows(store, table):
    return sorted(spark_rows(store.read(table)), key=repr)


class Stop(Exception):
    pass


def test_notes_without_a_written_parent_are_refused(spark):
    # Made-up notes: the last two rows repeat a record id, once with a known patient.
    rows = [(1, 10, 100), (2, 10, None), (3, None, 100), (4, 11, None), (5, 10, 999), (None, 10, 100), (6, 10, 100), (6, 11, 100)]
    notes = spark.createDataFrame([(*r, "text") for r in rows], "doc_id bigint, subject_id bigint, hadm_id bigint, text string")
    patients = spark.createDataFrame([(10,), (10,), (None,)], "subject_id bigint")
    admissions = spark.createDataFrame([(100,), (None,)], "hadm_id bigint")
    judged = mutate.screen_notes(notes, patients, admissions)
    refused = [(r.doc_id, r.subject_id, r.hadm_id) for r in judged.collect() if r.reason == mutate.PARENT_MISSING]
    assert judged.count() == len(rows)
    assert sorted(refused, key=repr) == sorted([rows[2], rows[3], rows[4], rows[7]], key=repr)


def test_update_changes_only_the_selected_note(spark, sf01):
    notes = read_tables(spark, sf01).noteevents
    updated = jobs.update_note_text(spark, sf01)
    changed = updated.exceptAll(notes)
    assert changed.count() == notes.filter((F.col("row_id") == 2) & (F.col("category") == "Radiology")).count()
    assert changed.filter(F.col("text") != ingest.SEED_NOTE_TEXT).count() == 0
    assert updated.count() == notes.count()


def test_create_and_clear_tables(spark, sf001):
    report = jobs.create_tables(spark, sf001)
    rows = report.collect()
    assert len(rows) == 59
    required = {(r["table_name"], r["column_name"]) for r in rows if not r["nullable"]}
    assert required == {(t, c) for t, cols in schemas.REQUIRED_COLUMNS.items() for c in cols}
    cleared = dict(spark_rows(jobs.clear_tables(spark, sf001)))
    dictionary = read_tables(spark, sf001).d_icd_diagnoses.count()
    assert cleared == {**{t: 0 for t in tables_io.CLEAR_ORDER}, "d_icd_diagnoses": dictionary}


def test_clear_documents_is_repeatable(spark, sf001):
    assert dict(spark_rows(jobs.clear_documents(spark, sf001))) == {"patients": False, "noteevents": False}


def test_export_round_trips_every_field(spark, sf001):
    exported = jobs.export_documents_json(spark, sf001)
    t = read_tables(spark, sf001)
    assert exported.filter(F.col("kind") == "note").count() == t.noteevents.count()
    patient_docs = exported.filter(F.col("kind") == "patient").collect()
    assert len(patient_docs) == t.patients.count()
    sample = json.loads(patient_docs[0]["document"])
    assert set(sample) == set(schemas.PATIENT_FIELDS) | {"admissions"}
    with_adm = [json.loads(r["document"]) for r in patient_docs if '"hadm_id"' in r["document"]][0]
    adm = with_adm["admissions"][0]
    assert set(adm) == set(schemas.ADMISSION_FIELDS) | {"icustays", "diagnoses_icd"}
    assert "T" in adm["admittime"] or adm["admittime"] is None
    childless = [json.loads(r["document"]) for r in patient_docs if '"admissions":null' in r["document"]]
    no_adm = t.patients.join(t.admissions, "subject_id", "left_anti").count()
    assert len(childless) == no_adm


STORE_CASES = [
    (jobs.create_tables, tsql.CREATE_TABLES_SQL),
    (jobs.clear_tables, tsql.CLEAR_TABLES_SQL),
    (jobs.migrate_to_documents, docsql.MIGRATE_TO_DOCUMENTS_SQL),
    (jobs.clear_documents, docsql.CLEAR_DOCUMENTS_SQL),
    (jobs.update_note_text, isql.UPDATE_NOTE_TEXT_SQL),
    (jobs.seed_query_rows, isql.SEED_QUERY_ROWS_SQL),
    (jobs.append_incoming_documents, isql.APPEND_INCOMING_DOCUMENTS_SQL),
    (jobs.stream_note_documents, NOTE_DOCUMENTS_SQL),
    (jobs.load_json_records, isql.LOAD_JSON_RECORDS_SQL),
    (jobs.append_note_rows, isql.APPEND_NOTE_ROWS_SQL),
    (jobs.append_incoming_patients, isql.APPEND_INCOMING_PATIENTS_SQL),
    (jobs.stream_incoming_patients, isql.APPEND_INCOMING_PATIENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", STORE_CASES, ids=[c[0].__name__ for c in STORE_CASES])
def test_store_jobs_match_reference_sql(spark, job, sql, scale):
    folder = _folder(scale)
    assert_same(job(spark, folder), connect(folder), sql)
