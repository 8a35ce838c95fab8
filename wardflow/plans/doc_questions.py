"""The twenty clinical questions, answered over patient and note documents.

These work on the nested columns directly: array predicates (``exists``,
``filter``, ``aggregate``) decide on a document before anything is
exploded, and only the fields a question needs are pulled out of the
arrays. Each keeps the document model's own semantics, which differ from
the relational form in places: a NULL care unit differs from any unit,
keyword search ignores case, and notes name their patient directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.functions.arrays import element_count, first_element, nested_count
from wardflow.operators.unnest import admission_rows, diagnosis_rows, icustay_rows
from wardflow.plans.questions import count_notes_per_admission, first_notes, not_in_error

_ADMISSION_SCALARS = list(schemas.ADMISSION_FIELDS)


def doc_patient_roster(docs: DataFrame) -> DataFrame:
    """Every document's id, birth date and gender, by id."""
    return docs.select(
        F.col("subject_id").alias("patient_id"), F.col("dob").alias("date_of_birth"), "gender"
    ).orderBy("patient_id")


def doc_admission_history(docs: DataFrame, subject_id: int = 10006) -> DataFrame:
    """One document's admissions with their child arrays, by admission time (NULL first)."""
    return (
        docs.filter(F.col("subject_id") == subject_id)
        .select(F.inline("admissions"))
        .orderBy(F.col("admittime").asc_nulls_first(), F.col("hadm_id").asc_nulls_last())
    )


def doc_admissions_per_patient(docs: DataFrame) -> DataFrame:
    """Admission elements per document, most admitted first; empty documents omitted."""
    return (
        docs.select(
            F.col("subject_id").alias("patient_id"),
            element_count(F.col("admissions")).alias("number_of_admissions"),
        )
        .filter(F.col("number_of_admissions") > 0)
        .orderBy(F.col("number_of_admissions").desc(), F.col("patient_id").asc())
    )


def doc_discharged_to(docs: DataFrame, location: str = "HOME") -> DataFrame:
    """Documents with an admission discharged to exactly ``location``, by id."""
    return (
        docs.filter(F.exists(F.col("admissions").getField("discharge_location"), lambda d: d == location))
        .select(F.col("subject_id").alias("patient_id"), "gender", F.col("dob").alias("date_of_birth"))
        .orderBy("patient_id")
    )


def doc_insured_by(docs: DataFrame, insurance: str = "Private") -> DataFrame:
    """One row per admission element paid by exactly ``insurance``."""
    return (
        docs.select("subject_id", "gender", "dob", F.explode("admissions.insurance").alias("insurance"))
        .filter(F.col("insurance") == insurance)
    )


def doc_icu_transfers(docs: DataFrame) -> DataFrame:
    """Distinct ICU stay elements whose units differ, a NULL unit differing from any text."""
    return (
        icustay_rows(docs, "subject_id", "gender", "dob")
        .filter(~F.col("s.first_careunit").eqNullSafe(F.col("s.last_careunit")))
        .select(
            "subject_id",
            "gender",
            "dob",
            F.col("s.icustay_id").alias("icustay_id"),
            F.col("s.first_careunit").alias("transfer_from"),
            F.col("s.last_careunit").alias("transfer_to"),
        )
        .distinct()
    )


def doc_repeat_icu_patients(docs: DataFrame, more_than: int = 1) -> DataFrame:
    """Documents embedding more than ``more_than`` ICU stays in total."""
    return docs.select(
        "subject_id", "gender", "dob", nested_count(F.col("admissions"), "icustays").alias("icu_stay_count")
    ).filter(F.col("icu_stay_count") > more_than)


def doc_stays_in_unit(docs: DataFrame, unit: str = "MICU") -> DataFrame:
    """One row per ICU stay element that began and ended in ``unit``."""
    return (
        icustay_rows(docs, "subject_id", "gender", "dob")
        .filter((F.col("s.first_careunit") == unit) & (F.col("s.last_careunit") == unit))
        .select(
            "subject_id",
            "gender",
            "dob",
            F.col("s.first_careunit").alias("first_careunit"),
            F.col("s.last_careunit").alias("last_careunit"),
        )
    )


def doc_admission_notes(notes: DataFrame, hadm_id: int = 104697) -> DataFrame:
    """Note documents of one admission id, whether or not the admission exists."""
    return notes.filter(F.col("hadm_id") == hadm_id).select(
        "hadm_id", "subject_id", "category", "description", "text"
    )


def doc_sample_notes(notes: DataFrame, category: str = "Discharge summary", n: int = 10) -> DataFrame:
    """A fixed number of note documents of one category, in a total order."""
    return first_notes(notes, category, n)


def doc_notes_per_admission(notes: DataFrame) -> DataFrame:
    """Note documents per non-NULL admission id, most documented first."""
    return count_notes_per_admission(notes)


def doc_patient_diagnoses(docs: DataFrame, subject_id: int = 10006) -> DataFrame:
    """One document's diagnosis elements with embedded titles, unknown and NULL codes kept."""
    return diagnosis_rows(docs.filter(F.col("subject_id") == subject_id), "subject_id").select(
        "subject_id",
        F.col("d.icd9_code").alias("icd9_code"),
        F.col("d.short_title").alias("short_title"),
        F.col("d.long_title").alias("long_title"),
    )


def doc_top_diagnoses(docs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent embedded (code, titles) groups; each unknown code is its own group."""
    grouped = (
        diagnosis_rows(docs)
        .select(F.col("d.icd9_code").alias("icd9_code"), F.col("d.short_title").alias("short_title"), F.col("d.long_title").alias("long_title"))
        .groupBy("icd9_code", "short_title", "long_title")
        .agg(F.count(F.lit(1)).alias("diagnosis_count"))
    )
    return (
        grouped.orderBy(
            F.col("diagnosis_count").desc(),
            F.col("icd9_code").asc_nulls_last(),
            F.col("short_title").asc_nulls_last(),
            F.col("long_title").asc_nulls_last(),
        )
        .limit(k)
        .select("diagnosis_count", "short_title", "long_title")
    )


def doc_icu_admissions_with(docs: DataFrame, code: str = "401.9") -> DataFrame:
    """Admission elements with an ICU stay and a diagnosis coded exactly ``code``.

    Each is reduced to its first stay (lowest ``icustay_id``) and its first
    matching diagnosis in array order, both as single structs.
    """
    def has_code(d):
        return d["icd9_code"] == code

    adm = admission_rows(
        docs.filter(
            F.exists(
                "admissions",
                lambda a: (element_count(a["icustays"]) > 0) & F.exists(a["diagnoses_icd"], has_code),
            )
        )
    ).filter((element_count(F.col("a.icustays")) > 0) & F.exists(F.col("a.diagnoses_icd"), has_code))
    return adm.select(
        *[F.col(f"a.{c}").alias(c) for c in _ADMISSION_SCALARS],
        F.array_min("a.icustays").alias("icustays"),
        first_element(F.filter("a.diagnoses_icd", has_code)).alias("diagnoses_icd"),
    )


def doc_never_in_icu(docs: DataFrame, limit: int | None = None) -> DataFrame:
    """Whole documents without any embedded ICU stay, by id; at most ``limit`` of them if it is given."""
    found = docs.filter(nested_count(F.col("admissions"), "icustays") == 0).orderBy("subject_id")
    return found.limit(limit) if limit is not None else found


def _note_patients(notes: DataFrame) -> DataFrame:
    return notes.select("subject_id", "hadm_id").distinct()


def doc_admissions_with_note(docs: DataFrame, notes: DataFrame, category: str = "Radiology") -> DataFrame:
    """Distinct (subject_id, hadm_id) of notes in ``category``, gender from the note's own patient."""
    pairs = _note_patients(notes.filter(F.col("category") == category))
    return pairs.join(docs.select("subject_id", "gender"), "subject_id").select("subject_id", "gender", "hadm_id")


def doc_patients_with_keyword(
    docs: DataFrame, notes: DataFrame, category: str = "Radiology", keyword: str = "chest"
) -> DataFrame:
    """Whole documents of patients with a ``category`` note holding ``keyword`` in any case, accented letters too."""
    holds = F.lower("text").contains(F.lower(F.lit(keyword)))
    subjects = notes.filter((F.col("category") == category) & holds).select("subject_id")
    return docs.join(subjects, "subject_id", "left_semi").select(*docs.columns)


def doc_valid_discharge_summaries(docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Distinct (subject_id, hadm_id) of valid discharge summaries, birth date from the note's patient."""
    pairs = _note_patients(
        notes.filter((F.col("category") == "Discharge summary") & not_in_error(F.col("iserror")))
    )
    return pairs.join(docs.select("subject_id", "dob"), "subject_id").select("subject_id", "hadm_id", "dob")


def doc_admissions_with_any_note(notes: DataFrame, categories: Sequence[str] = ("Radiology", "ECG")) -> DataFrame:
    """Distinct (subject_id, hadm_id) of notes in any of ``categories``; no patient lookup."""
    return _note_patients(notes.filter(F.col("category").isin(list(categories))))


def _document_summaries(docs: DataFrame) -> DataFrame:
    return docs.select(
        "subject_id",
        "gender",
        "dob",
        element_count(F.col("admissions")).alias("total_admissions"),
        nested_count(F.col("admissions"), "icustays").alias("total_icu_stays"),
        nested_count(F.col("admissions"), "diagnoses_icd").alias("total_diagnoses"),
    )


def doc_patient_summary(docs: DataFrame, subject_id: int = 10104) -> DataFrame:
    """One document's admission, ICU stay and diagnosis element totals."""
    return _document_summaries(docs.filter(F.col("subject_id") == subject_id))


def doc_patient_summary_all(docs: DataFrame) -> DataFrame:
    """Element totals for every document."""
    return _document_summaries(docs)
