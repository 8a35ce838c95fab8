"""Answer the twenty questions both ways and report how each pair agrees.

The patient documents are built once and materialised in the shared
checkpoint folder, then every document question reads them; each pair is
compared as multisets on the columns both answers share. Differences that
follow from the two forms' definitions (NULL units, case-insensitive
search, the note's own patient) are
reported, not corrected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.nest import nest_patients, note_documents
from wardflow.operators.validate import compare_results
from wardflow.plans import doc_questions as dq
from wardflow.plans import questions as q
from wardflow.session import cut_lineage
from wardflow.tables import HospitalTables

Docs = DataFrame
Notes = DataFrame

# Question number -> (table form, document form over (documents, note documents)).
QUESTIONS: dict[int, tuple[Callable[[HospitalTables], DataFrame], Callable[[Docs, Notes], DataFrame]]] = {
    1: (q.patient_roster, lambda d, n: dq.doc_patient_roster(d)),
    2: (q.admission_history, lambda d, n: dq.doc_admission_history(d)),
    3: (q.admissions_per_patient, lambda d, n: dq.doc_admissions_per_patient(d)),
    4: (q.discharged_to, lambda d, n: dq.doc_discharged_to(d)),
    5: (q.insured_by, lambda d, n: dq.doc_insured_by(d)),
    6: (q.icu_transfers, lambda d, n: dq.doc_icu_transfers(d)),
    7: (q.repeat_icu_patients, lambda d, n: dq.doc_repeat_icu_patients(d)),
    8: (q.stays_in_unit, lambda d, n: dq.doc_stays_in_unit(d)),
    9: (q.admission_notes, lambda d, n: dq.doc_admission_notes(n)),
    10: (q.sample_notes, lambda d, n: dq.doc_sample_notes(n)),
    11: (q.notes_per_admission, lambda d, n: dq.doc_notes_per_admission(n)),
    12: (q.patient_diagnoses, lambda d, n: dq.doc_patient_diagnoses(d)),
    13: (q.top_diagnoses, lambda d, n: dq.doc_top_diagnoses(d)),
    14: (q.icu_admissions_with, lambda d, n: dq.doc_icu_admissions_with(d)),
    15: (q.never_in_icu, lambda d, n: dq.doc_never_in_icu(d)),
    16: (q.admissions_with_note, lambda d, n: dq.doc_admissions_with_note(d, n)),
    17: (q.patients_with_keyword, lambda d, n: dq.doc_patients_with_keyword(d, n)),
    18: (q.valid_discharge_summaries, lambda d, n: dq.doc_valid_discharge_summaries(d, n)),
    19: (q.admissions_with_any_note, lambda d, n: dq.doc_admissions_with_any_note(n)),
    20: (q.patient_summary, lambda d, n: dq.doc_patient_summary(d)),
}


def _comparable(df: DataFrame) -> list[str]:
    """Columns a multiset comparison can group by (scalar and struct columns, not arrays)."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() not in ("array", "map")]


def run_question_suite(t: HospitalTables, docs: DataFrame | None = None, notes: DataFrame | None = None) -> DataFrame:
    """One row per question: both row counts and the rows found on one side only."""
    docs = docs if docs is not None else cut_lineage(nest_patients(t))
    notes = notes if notes is not None else note_documents(t)
    result = None
    for number, (table_form, document_form) in QUESTIONS.items():
        left = table_form(t)
        right = document_form(docs, notes)
        shared = [c for c in _comparable(left) if c in set(_comparable(right))]
        row = compare_results(left, right, shared).select(
            F.lit(number).alias("question"),
            F.col("left_rows").alias("table_rows"),
            F.col("right_rows").alias("document_rows"),
            F.col("only_left").alias("only_in_tables"),
            F.col("only_right").alias("only_in_documents"),
        )
        result = row if result is None else result.unionByName(row)
    return result
