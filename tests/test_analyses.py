"""Next stays, timelines, code pairs, note search, enforced rules and random shares, on made-up rows and against SQL."""

from __future__ import annotations

import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

from builders import tables
from oracle import assert_same, connect
from wardflow import jobs
from wardflow.operators.validate import check_constraints, sample_patients_fraction
from wardflow.plans import comorbidity, enforce, note_search, timelines, timelines_sql
from wardflow.tables import read_tables

CASES = [
    (jobs.readmissions, timelines_sql.READMISSIONS_SQL),
    (jobs.patient_journey, timelines_sql.PATIENT_JOURNEY_SQL),
    (jobs.comorbid_diagnoses, comorbidity.COMORBID_DIAGNOSES_SQL),
    (jobs.search_notes, note_search.SEARCH_NOTES_SQL),
    (jobs.enforce_constraints, enforce.ENFORCE_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_reference_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), connect(folder), sql)


def day(n: float) -> datetime.datetime:
    return datetime.datetime(2150, 1, 1) + datetime.timedelta(days=n)


def test_next_stays(spark):
    stays = [  # patient, stay, admitted, discharged
        (1, 11, 0, 5), (1, 13, 35, 36), (1, 12, 35, 80), (1, 14, 70.5, 71), (1, 15, None, 3), (1, 16, 400, None), (2, 21, 1, 2), (None, 31, 1, 2), (None, 32, 3, 4),
    ]
    rows = [
        {"subject_id": s, "hadm_id": h, "admittime": None if a is None else day(a), "dischtime": None if d is None else day(d)} for s, h, a, d in stays
    ]
    found = {r.hadm_id: tuple(r)[2:] for r in timelines.readmissions(tables(spark, admissions=rows)).collect()}
    none = (None, None, False)
    assert found == {
        11: (12, 30.0, True), 12: (14, -9.5, False), 13: (14, 34.5, False), 14: (16, 329.0, False), 15: none, 16: none, 21: none, 31: none, 32: none,
    }


def test_simultaneous_events_share_a_step(spark):
    t = tables(
        spark,
        admissions=[{"subject_id": 1, "hadm_id": 10, "admittime": day(0), "dischtime": day(40), "deathtime": day(40), "admission_type": "URGENT"}],
        icustays=[{"subject_id": 1, "hadm_id": 99, "icustay_id": 7, "intime": day(0), "first_careunit": "CCU"}, {"subject_id": None, "icustay_id": 8, "intime": day(3)}],
        noteevents=[{"row_id": 5, "subject_id": 1, "chartdate": day(40).date(), "category": "ECG"}] * 2 + [{"row_id": 6, "subject_id": 1, "charttime": day(41)}],
    )
    found = sorted((r.subject_id or 0, r.step, r.event, r.hadm_id, r.source_id, r.detail) for r in timelines.patient_journey(t).collect())
    assert found == [
        (0, 1, "icu_in", None, 8, None), (1, 1, "admission", 10, 10, "URGENT"), (1, 1, "icu_in", 99, 7, "CCU"),
        (1, 3, "death", 10, 10, None), (1, 3, "discharge", 10, 10, None), (1, 3, "note", None, 5, "ECG"), (1, 6, "note", None, 6, None),
    ]


@pytest.mark.parametrize("slice_size", [256, 1])
def test_codes_that_occur_together(spark, slice_size):
    rows = [(1, "4019"), (1, "4019"), (1, "4280"), (1, None), (2, "4280"), (2, "4019"), (3, "4019"), (4, "401.9"), (4, "X"), (5, None)]
    t = tables(spark, diagnoses_icd=[{"hadm_id": h, "icd9_code": c} for h, c in rows])
    found = {tuple(r) for r in comorbidity.comorbid_diagnoses(t, slice_size).collect()}
    assert found == {("4019", "4280", "Hypertension NOS", "CHF NOS", 2, 2 * 4 / (3 * 2)), ("401.9", "X", "Hypertension NOS", None, 1, 4.0)}


def test_search_ranks_whole_words(spark):
    texts = ["Chest pain, chest", "PAIN in Manchester today", "nothing here at all", None, "chest pain, chest", "", "Brustschmerz übel"]
    notes = tables(spark, noteevents=[{"row_id": i, "text": text} for i, text in enumerate(texts)] + [{"row_id": 1, "text": texts[1]}]).noteevents
    found = note_search.search_notes(notes, ("chest", "CHEST", "pain")).collect()
    n, mean = 6, (3 + 4 + 4 + 3 + 0 + 2) / 6

    def part(f, size, holding):
        return math.log(1 + (n - holding + 0.5) / (holding + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))

    assert [r.row_id for r in found] == [0, 4, 1]
    assert [r.score for r in found] == pytest.approx([part(2, 3, 2) + part(1, 3, 3)] * 2 + [part(1, 4, 3)])
    assert [r.row_id for r in note_search.search_notes(notes, ["Übel"], k=1).collect()] == [6]
    assert note_search.search_notes(notes, ["missing"]).count() == 0 and note_search.search_notes(notes, []).count() == 0


def test_notes_are_judged_without_moving_their_texts(spark):
    notes = [{"row_id": r, "subject_id": s, "hadm_id": 10, "text": text} for r, s, text in ((1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (2, 1, "c"), (3, 9, "d"), (None, 1, "e"), (None, 1, "e"))]
    t = tables(spark, patients=[{"subject_id": 1}], admissions=[{"subject_id": 1, "hadm_id": 10}], noteevents=notes)
    judged = enforce._judge(t.noteevents, "noteevents", {"patients": t.patients, "admissions": t.admissions})
    # Only rows that share their id are compared whole.
    assert judged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = sorted((r.text, r.row_id, r.rules) for r in judged.collect())
    assert found == [
        ("a", 1, []), ("b", 2, ["primary_key"]), ("c", 2, ["primary_key"]), ("d", 3, ["foreign_key"]), ("e", None, ["not_null", "primary_key"]),
    ]


def test_a_share_of_patients_depends_on_ids_and_seed_only(spark, sf01):
    t = read_tables(spark, sf01)
    many = t.replace(patients=spark.range(20_000).select(F.col("id").alias("subject_id")))

    def ids(seed, fraction=0.1):
        return {r.subject_id for r in sample_patients_fraction(many, fraction, seed).collect()}

    drawn = ids(0)
    assert abs(len(drawn) - 2000) < 3 + 5 * math.sqrt(20_000 * 0.09)
    shuffled = many.replace(patients=many.patients.repartition(7).orderBy(F.rand(1)))
    assert drawn == {r.subject_id for r in sample_patients_fraction(shuffled, 0.1).collect()}
    assert len(drawn & ids(1)) < 400 and drawn < ids(0, 0.2)
    assert not ids(0, 0.0) and len(ids(0, 1.0)) == 20_000
