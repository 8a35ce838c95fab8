"""Hand-written cases where the table form and the document form are meant to differ."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from builders import tables
from wardflow.operators import mutate, nest, validate
from wardflow.plans import doc_questions as dq
from wardflow.plans import questions as q

T0 = datetime.datetime(2150, 1, 1, 8, 0)


def _docs(t):
    return nest.nest_patients(t)


def test_diagnoses_fan_out_over_icu_stays(spark):
    t = tables(
        spark,
        patients=[{"subject_id": 1, "gender": "F"}],
        admissions=[{"subject_id": 1, "hadm_id": 10}],
        icustays=[{"subject_id": 1, "hadm_id": 10, "icustay_id": 100}, {"subject_id": 1, "hadm_id": 10, "icustay_id": 101}],
        diagnoses_icd=[{"subject_id": 1, "hadm_id": 10, "seq_num": n, "icd9_code": "4019"} for n in (1, 2, 3)],
    )
    fan = q.patient_summary(t, subject_id=1).first()
    flat = q.patient_summary(t, subject_id=1, fanout=False).first()
    doc = dq.doc_patient_summary(_docs(t), subject_id=1).first()
    assert (fan["total_admissions"], fan["total_icu_stays"], fan["total_diagnoses"]) == (1, 2, 6)
    assert flat["total_diagnoses"] == 3
    assert (doc["total_admissions"], doc["total_icu_stays"], doc["total_diagnoses"]) == (1, 2, 3)


def test_null_care_unit(spark):
    t = tables(
        spark,
        patients=[{"subject_id": 1}],
        admissions=[{"subject_id": 1, "hadm_id": 10}],
        icustays=[
            {"subject_id": 1, "hadm_id": 10, "icustay_id": 100, "first_careunit": "MICU", "last_careunit": None},
            {"subject_id": 1, "hadm_id": 10, "icustay_id": 101, "first_careunit": None, "last_careunit": None},
            {"subject_id": 1, "hadm_id": 10, "icustay_id": 102, "first_careunit": "MICU", "last_careunit": "SICU"},
        ],
    )
    assert sorted(r["icustay_id"] for r in q.icu_transfers(t).collect()) == [102]
    assert sorted(r["icustay_id"] for r in dq.doc_icu_transfers(_docs(t)).collect()) == [100, 102]


def test_keyword_spellings(spark):
    notes = [
        {"subject_id": s, "hadm_id": s * 10, "category": "Radiology", "text": text}
        for s, text in [(1, "pain in the CHEST"), (2, "visit to Manchester"), (3, "cHeSt film"), (4, None)]
    ]
    t = tables(
        spark,
        patients=[{"subject_id": s} for s in (1, 2, 3, 4)],
        admissions=[{"subject_id": s, "hadm_id": s * 10} for s in (1, 2, 3, 4)],
        noteevents=notes,
    )
    assert sorted(r["subject_id"] for r in q.patients_with_keyword(t).collect()) == [1, 2]
    docs = dq.doc_patients_with_keyword(_docs(t), nest.note_documents(t))
    assert sorted(r["subject_id"] for r in docs.collect()) == [1, 2, 3]


def test_document_never_in_icu_is_capped_only_on_request(spark):
    t = tables(spark, patients=[{"subject_id": s} for s in range(1, 202)])
    assert q.never_in_icu(t).count() == 201
    capped = dq.doc_never_in_icu(_docs(t), limit=200)
    assert capped.count() == 200
    assert capped.agg(F.max("subject_id")).first()[0] == 200
    assert dq.doc_never_in_icu(_docs(t)).count() == 201


def test_dotted_code_needs_an_icu_stay(spark):
    t = tables(
        spark,
        patients=[{"subject_id": 1}],
        admissions=[{"subject_id": 1, "hadm_id": h} for h in (10, 11, 12)],
        icustays=[{"subject_id": 1, "hadm_id": h, "icustay_id": h * 10} for h in (10, 12)],
        diagnoses_icd=[
            {"subject_id": 1, "hadm_id": 10, "seq_num": 1, "icd9_code": "401.9"},
            {"subject_id": 1, "hadm_id": 11, "seq_num": 1, "icd9_code": "401.9"},
            {"subject_id": 1, "hadm_id": 12, "seq_num": 1, "icd9_code": "4019"},
        ],
    )
    assert [r["hadm_id"] for r in q.icu_admissions_with(t).collect()] == [10]
    doc = dq.doc_icu_admissions_with(_docs(t)).collect()
    assert [r["hadm_id"] for r in doc] == [10]
    assert doc[0]["icustays"]["icustay_id"] == 100 and doc[0]["diagnoses_icd"]["icd9_code"] == "401.9"


def test_unknown_and_null_codes(spark):
    dx = [
        {"subject_id": 1, "hadm_id": 10, "seq_num": 1, "icd9_code": None},
        {"subject_id": 1, "hadm_id": 10, "seq_num": 2, "icd9_code": "XXX1"},
        {"subject_id": 1, "hadm_id": 10, "seq_num": 3, "icd9_code": "XXX2"},
        {"subject_id": 1, "hadm_id": 10, "seq_num": 4, "icd9_code": "4019"},
    ]
    t = tables(spark, patients=[{"subject_id": 1}], admissions=[{"subject_id": 1, "hadm_id": 10}], diagnoses_icd=dx)
    assert [r["icd9_code"] for r in q.patient_diagnoses(t, subject_id=1).collect()] == ["4019"]
    assert sorted((r["icd9_code"] or "") for r in dq.doc_patient_diagnoses(_docs(t), subject_id=1).collect()) == [
        "",
        "4019",
        "XXX1",
        "XXX2",
    ]
    table_groups = sorted((r["diagnosis_count"], r["short_title"] or "") for r in q.top_diagnoses(t).collect())
    assert table_groups == [(1, "Hypertension NOS"), (2, "")]
    doc_groups = sorted(r["diagnosis_count"] for r in dq.doc_top_diagnoses(_docs(t)).collect())
    assert doc_groups == [1, 1, 1, 1]


def test_note_names_another_patient(spark):
    t = tables(
        spark,
        patients=[{"subject_id": 1}, {"subject_id": 2}],
        admissions=[{"subject_id": 1, "hadm_id": 10}],
        noteevents=[{"subject_id": 2, "hadm_id": 10, "category": "ECG"}],
    )
    assert [(r["subject_id"], r["hadm_id"]) for r in q.admissions_with_any_note(t).collect()] == [(1, 10)]
    assert [(r["subject_id"], r["hadm_id"]) for r in dq.doc_admissions_with_any_note(nest.note_documents(t)).collect()] == [(2, 10)]


def test_null_admission_time_order_and_ties(spark):
    t = tables(
        spark,
        patients=[{"subject_id": 1}],
        admissions=[
            {"subject_id": 1, "hadm_id": 12, "admittime": T0},
            {"subject_id": 1, "hadm_id": 11, "admittime": None},
            {"subject_id": 1, "hadm_id": 10, "admittime": T0},
        ],
        diagnoses_icd=[
            {"subject_id": 1, "hadm_id": 10, "seq_num": 1, "icd9_code": c} for c in ("4280", "25000", "4019", "401.9")
        ],
    )
    assert [r["hadm_id"] for r in q.admission_history(t, subject_id=1).collect()] == [10, 12, 11]
    assert [r["hadm_id"] for r in dq.doc_admission_history(_docs(t), subject_id=1).collect()] == [11, 10, 12]
    top = q.top_diagnoses(t, k=3).collect()
    assert [r["long_title"] for r in top] == [
        "Diabetes mellitus without complication",
        "Unspecified essential hypertension",
        "Unspecified essential hypertension",
    ]


def test_empty_children_in_both_shapes(spark):
    t = tables(
        spark,
        patients=[{"subject_id": 1}, {"subject_id": 2}],
        admissions=[{"subject_id": 2, "hadm_id": 20}],
    )
    loader = {r["subject_id"]: r for r in nest.nest_patients(t).collect()}
    export = {r["subject_id"]: r for r in nest.nest_patients_export(t).collect()}
    assert loader[1]["admissions"] == [] and export[1]["admissions"] is None
    assert loader[2]["admissions"][0]["icustays"] == [] and export[2]["admissions"][0]["icustays"] is None
    for docs in (nest.nest_patients(t), nest.nest_patients_export(t)):
        sums = {r["subject_id"]: tuple(r)[3:] for r in dq.doc_patient_summary_all(docs).collect()}
        assert sums == {1: (0, 0, 0), 2: (1, 0, 0)}


def test_null_death_times_counted_on_both_sides(spark):
    t = tables(
        spark,
        patients=[{"subject_id": 1}],
        admissions=[{"subject_id": 1, "hadm_id": 10}, {"subject_id": 1, "hadm_id": 11}],
    )
    pairs = {r["pair"]: (r["table_nulls"], r["document_nulls"]) for r in validate.reconcile_nulls(t, _docs(t), nest.note_documents(t)).collect()}
    assert pairs["admissions.deathtime"] == (2, 2)


def test_append_rows_is_gated_by_the_declared_rules(spark):
    t = tables(
        spark,
        patients=[{"subject_id": 1}],
        admissions=[{"subject_id": 1, "hadm_id": 10}],
    )
    good = spark.createDataFrame([(5, 1, 11)], "row_id bigint, subject_id bigint, hadm_id bigint")
    grown, problems = mutate.append_rows(t, "admissions", good)
    assert grown.count() == 2 and problems.count() == 0
    assert grown.filter("hadm_id = 11").first()["insurance"] is None
    # Made-up bad batch: a repeated row id, an unknown patient and an over-long location.
    bad = spark.createDataFrame(
        [(1, 1, 12, "x" * 51), (6, 99, 13, None)],
        "row_id bigint, subject_id bigint, hadm_id bigint, discharge_location string",
    )
    same, problems = mutate.append_rows(t, "admissions", bad)
    assert same.count() == 1
    assert sorted(r["rule"] for r in problems.collect()) == [
        "foreign_key:subject_id",
        "key_present:row_id",
        "length:discharge_location",
    ]


def test_more_diagnoses_are_nested_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(nest, "_DIAGNOSES_PER_TASK", 2)
    t = tables(
        spark,
        patients=[{"subject_id": s} for s in range(10)],
        admissions=[{"subject_id": s, "hadm_id": 10 + s} for s in range(10)],
        diagnoses_icd=[{"hadm_id": 10 + s, "seq_num": n, "icd9_code": "4019"} for s in range(10) for n in range(5)],
    )
    docs = nest.nest_patients(t)
    assert docs.rdd.getNumPartitions() == 25
    assert [[len(a.diagnoses_icd) for a in r.admissions] for r in docs.collect()] == [[5]] * 10
