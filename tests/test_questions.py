"""Document questions against its reference SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, connect
from wardflow import jobs
from wardflow.operators import nest_sql, unnest_sql
from wardflow.plans import doc_questions_sql as dsql

# (job, reference SQL, whether the SQL fixes the row order)
CASES = [
    (jobs.doc_admissions_per_patient, dsql.DOC_ADMISSIONS_PER_PATIENT_SQL, True),
    (jobs.doc_discharged_to, dsql.DOC_DISCHARGED_TO_SQL, True),
    (jobs.doc_insured_by, dsql.DOC_INSURED_BY_SQL, False),
    (jobs.doc_icu_transfers, dsql.DOC_ICU_TRANSFERS_SQL, False),
    (jobs.doc_repeat_icu_patients, dsql.DOC_REPEAT_ICU_PATIENTS_SQL, False),
    (jobs.doc_stays_in_unit, dsql.DOC_STAYS_IN_UNIT_SQL, False),
    (jobs.doc_admission_notes, dsql.DOC_ADMISSION_NOTES_SQL, False),
    (jobs.doc_patient_diagnoses, dsql.DOC_PATIENT_DIAGNOSES_SQL, False),
    (jobs.doc_top_diagnoses, dsql.DOC_TOP_DIAGNOSES_SQL, True),
    (jobs.doc_admission_history, dsql.DOC_ADMISSION_HISTORY_SQL, True),
    (jobs.doc_icu_admissions_with, dsql.DOC_ICU_ADMISSIONS_WITH_SQL, False),
    (jobs.doc_never_in_icu, dsql.DOC_NEVER_IN_ICU_SQL, True),
    (jobs.doc_patients_with_keyword, dsql.DOC_PATIENTS_WITH_KEYWORD_SQL, False),
    (jobs.doc_admissions_with_note, dsql.DOC_ADMISSIONS_WITH_NOTE_SQL, False),
    (jobs.doc_valid_discharge_summaries, dsql.DOC_VALID_DISCHARGE_SUMMARIES_SQL, False),
    (jobs.doc_admissions_with_any_note, dsql.DOC_ADMISSIONS_WITH_ANY_NOTE_SQL, False),
    (jobs.doc_patient_summary, dsql.DOC_PATIENT_SUMMARY_SQL, False),
    (jobs.doc_patient_summary_all, dsql.DOC_PATIENT_SUMMARY_ALL_SQL, False),
    (jobs.unnest_admissions, unnest_sql.UNNEST_ADMISSIONS_SQL, False),
    (jobs.unnest_icustays, unnest_sql.UNNEST_ICUSTAYS_SQL, False),
    (jobs.unnest_diagnoses, unnest_sql.UNNEST_DIAGNOSES_SQL, False),
    (jobs.note_documents, nest_sql.NOTE_DOCUMENTS_SQL, False),
]


@pytest.fixture(scope="module")
def duck(sf01):
    return connect(sf01)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, duck, job, sql, ordered):
    assert_same(job(spark, sf01), duck, sql, ordered=ordered)


@pytest.fixture(scope="module")
def odd_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, job, sql, ordered):
    assert_same(job(spark, odd_folder), connect(odd_folder), sql, ordered=ordered)
