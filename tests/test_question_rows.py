"""The questions over a few made-up rows with known answers: NULLs, near matches, orphans and repeated stays."""

from __future__ import annotations

from datetime import datetime

import builders
import pytest

from wardflow.operators.nest import nest_patients, note_documents
from wardflow.plans import doc_questions as dq
from wardflow.plans import questions as q

BORN_1, BORN_2 = datetime(1900, 1, 1), datetime(1910, 2, 2)

ROWS = {
    "patients": [
        {"subject_id": 1, "gender": "F", "dob": BORN_1},
        {"subject_id": 2, "gender": "M", "dob": BORN_2},
        {"subject_id": 3, "gender": None, "dob": None},
    ],
    "admissions": [
        {"subject_id": 1, "hadm_id": 10, "discharge_location": "HOME", "insurance": "Private"},
        {"subject_id": 1, "hadm_id": 11, "discharge_location": "HOME", "insurance": "Private"},
        {"subject_id": 2, "hadm_id": 20, "discharge_location": "HOME ", "insurance": "private"},
        {"subject_id": 9, "hadm_id": 90, "discharge_location": "HOME", "insurance": "Private"},
    ],
    "icustays": [
        {"subject_id": 1, "hadm_id": 10, "icustay_id": 100, "first_careunit": "MICU", "last_careunit": "MICU"},
        {"subject_id": 1, "hadm_id": 10, "icustay_id": 101, "first_careunit": "MICU", "last_careunit": "SICU"},
        {"subject_id": 1, "hadm_id": 11, "icustay_id": 102, "first_careunit": "MICU", "last_careunit": None},
        {"subject_id": 1, "hadm_id": 11, "icustay_id": 103, "first_careunit": "CCU", "last_careunit": "CCU"},
    ],
    "noteevents": [
        {"subject_id": 1, "hadm_id": 10, "category": "Radiology", "text": "Chest clear", "iserror": None},
        {"subject_id": 1, "hadm_id": 10, "category": "Radiology", "text": "again", "iserror": 1},
        {"subject_id": 1, "hadm_id": 11, "category": "Discharge summary", "text": "home", "iserror": 1},
        {"subject_id": 2, "hadm_id": 20, "category": "Discharge summary", "text": "home", "iserror": 0},
        {"subject_id": 2, "hadm_id": None, "category": "ECG", "text": "normal"},
    ],
}

ROSTER = [(1, BORN_1, "F"), (2, BORN_2, "M"), (3, None, None)]
INSURED = [(1, "F", BORN_1, "Private")] * 2
NOTES_10 = [(10, 1, "Radiology", None, "Chest clear"), (10, 1, "Radiology", None, "again")]
SUMMARIES = [(None, None, "Discharge summary", None, "home")] * 2
MOVED = (1, "F", BORN_1, 101, "MICU", "SICU")

TABLE_ANSWERS = [
    (q.patient_roster, ROSTER),
    (q.admissions_per_patient, [(1, 2), (2, 1), (9, 1)]),
    (q.discharged_to, [(1, "F", BORN_1)]),
    (q.insured_by, INSURED),
    (q.icu_transfers, [MOVED]),
    (q.repeat_icu_patients, [(1, "F", BORN_1, 4)]),
    (q.stays_in_unit, [(1, "F", BORN_1, "MICU", "MICU")]),
    (lambda t: q.admission_notes(t, hadm_id=10), NOTES_10),
    (q.sample_notes, SUMMARIES),
    (q.notes_per_admission, [(10, 2), (11, 1), (20, 1)]),
    (lambda t: q.never_in_icu(t).select("subject_id"), [(2,), (3,)]),
    (q.admissions_with_note, [(1, "F", 10)]),
    (lambda t: q.patients_with_keyword(t).select("subject_id"), [(1,)]),
    (q.valid_discharge_summaries, [(2, 20, BORN_2)]),
    (q.admissions_with_any_note, [(1, 10)]),
]

DOCUMENT_ANSWERS = [
    (lambda d, n: dq.doc_patient_roster(d), ROSTER),
    (lambda d, n: dq.doc_admissions_per_patient(d), [(1, 2), (2, 1)]),
    (lambda d, n: dq.doc_discharged_to(d), [(1, "F", BORN_1)]),
    (lambda d, n: dq.doc_insured_by(d), INSURED),
    (lambda d, n: dq.doc_icu_transfers(d), [MOVED, (1, "F", BORN_1, 102, "MICU", None)]),
    (lambda d, n: dq.doc_repeat_icu_patients(d), [(1, "F", BORN_1, 4)]),
    (lambda d, n: dq.doc_stays_in_unit(d), [(1, "F", BORN_1, "MICU", "MICU")]),
    (lambda d, n: dq.doc_admission_notes(n, hadm_id=10), NOTES_10),
    (lambda d, n: dq.doc_sample_notes(n), SUMMARIES),
    (lambda d, n: dq.doc_notes_per_admission(n), [(10, 2), (11, 1), (20, 1)]),
    (dq.doc_admissions_with_note, [(1, "F", 10)]),
    (lambda d, n: dq.doc_patients_with_keyword(d, n, keyword="CHEST").select("subject_id"), [(1,)]),
    (dq.doc_valid_discharge_summaries, [(2, 20, BORN_2)]),
    (lambda d, n: dq.doc_admissions_with_any_note(n), [(1, 10), (2, None)]),
]


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.fixture(scope="module")
def hospital(spark):
    return builders.tables(spark, **ROWS)


@pytest.mark.parametrize("question,expected", TABLE_ANSWERS)
def test_question_over_tables(hospital, question, expected):
    assert _sorted(question(hospital).collect()) == _sorted(expected)


@pytest.mark.parametrize("question,expected", DOCUMENT_ANSWERS)
def test_question_over_documents(hospital, question, expected):
    found = question(nest_patients(hospital), note_documents(hospital))
    assert _sorted(found.collect()) == _sorted(expected)


def test_all_patients_without_intensive_care_are_listed(spark):
    many = builders.tables(spark, patients=[{"subject_id": i} for i in range(250)])
    assert dq.doc_never_in_icu(nest_patients(many)).count() == 250


def test_keyword_search_ignores_the_case_of_accented_letters(spark):
    notes = [{"subject_id": 1, "hadm_id": 10, "category": "Radiology", "text": "Radio de l'ÉPAULE"}]
    t = builders.tables(spark, patients=[{"subject_id": 1}], noteevents=notes)
    found = dq.doc_patients_with_keyword(nest_patients(t), note_documents(t), keyword="épaule")
    assert found.count() == 1
