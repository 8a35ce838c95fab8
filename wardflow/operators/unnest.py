"""Flatten patient documents back to admission-, ICU-stay- or diagnosis-level rows.

Each level carries its ancestors' ids. Parents without children vanish
(``explode``, not ``explode_outer``), and a NULL array counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import schemas

_ADMISSION_SCALARS = list(schemas.ADMISSION_FIELDS)
_STAY_FIELDS = [f.name for f in schemas.ICUSTAY_ELEMENT.fields]


def admission_rows(docs: DataFrame, *patient_fields: str) -> DataFrame:
    """One row per admission element: the requested patient fields and the element ``a``."""
    return docs.select(*patient_fields, F.explode("admissions").alias("a"))


def icustay_rows(docs: DataFrame, *patient_fields: str) -> DataFrame:
    """One row per ICU stay element: patient fields, ``hadm_id`` and the element ``s``."""
    return admission_rows(docs, *patient_fields).select(
        *patient_fields, F.col("a.hadm_id").alias("hadm_id"), F.explode("a.icustays").alias("s")
    )


def diagnosis_rows(docs: DataFrame, *patient_fields: str) -> DataFrame:
    """One row per diagnosis element: patient fields, ``hadm_id`` and the element ``d``."""
    return admission_rows(docs, *patient_fields).select(
        *patient_fields, F.col("a.hadm_id").alias("hadm_id"), F.explode("a.diagnoses_icd").alias("d")
    )


def unnest_admissions(docs: DataFrame) -> DataFrame:
    """Admission rows with the document's ``subject_id`` and the 16 scalar fields."""
    return admission_rows(docs, "subject_id").select(
        "subject_id", *[F.col(f"a.{c}").alias(c) for c in _ADMISSION_SCALARS]
    )


def unnest_icustays(docs: DataFrame) -> DataFrame:
    """ICU stay rows with patient and admission ids and the stay's 9 fields."""
    return icustay_rows(docs, "subject_id").select(
        "subject_id", "hadm_id", *[F.col(f"s.{c}").alias(c) for c in _STAY_FIELDS]
    )


def unnest_diagnoses(docs: DataFrame) -> DataFrame:
    """Diagnosis rows with patient and admission ids, code and embedded titles."""
    return diagnosis_rows(docs, "subject_id").select(
        "subject_id",
        "hadm_id",
        F.col("d.seq_num").alias("seq_num"),
        F.col("d.icd9_code").alias("icd9_code"),
        F.col("d.short_title").alias("short_title"),
        F.col("d.long_title").alias("long_title"),
    )
