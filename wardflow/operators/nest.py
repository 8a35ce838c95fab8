"""Reshape the hospital tables into patient documents and note documents.

A patient document is one row per patient holding its admissions, each
admission holding its ICU stays and its diagnoses with dictionary titles.

Plan shape: ICU stays and diagnoses are aggregated per ``hadm_id``
separately (aggregating them together would multiply them), joined to the
admissions on ``hadm_id`` (the three sides share that hash partitioning),
then admissions are aggregated per ``subject_id`` and joined to patients.
The number of tasks follows the number of diagnoses, so that the lists a
task builds and sorts fit its memory however many rows there are.
Spark broadcasts the dictionary, a small fixed table. ``collect_list`` gives no
order, so every element struct starts with its sort key and is sorted with
``sort_array``: admissions by ``hadm_id``, stays by ``icustay_id``,
diagnoses by ``seq_num`` then code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.tables import HospitalTables

LOADER = "loader"
EXPORT = "export"

_DIAGNOSES_PER_TASK = 100_000

_STAY_FIELDS = [f.name for f in schemas.ICUSTAY_ELEMENT.fields]
_DIAGNOSIS_FIELDS = [f.name for f in schemas.DIAGNOSIS_ELEMENT.fields]


def _sorted_list(df: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
    return df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def _children(arr: str, style: str, element_type) -> "F.Column":
    if style == LOADER:
        return F.coalesce(F.col(arr), F.array().cast(f"array<{element_type.simpleString()}>"))
    return F.col(arr)


def _tasks(t: HospitalTables) -> int:
    """How many tasks nest the rows. Left to itself Spark takes few: it goes by compressed sizes, and repeated titles compress well."""
    diagnoses = t.diagnoses_icd
    return max(diagnoses.sparkSession.sparkContext.defaultParallelism, -(-diagnoses.count() // _DIAGNOSES_PER_TASK))


def titled_diagnoses(t: HospitalTables, keep_unknown: bool = True) -> DataFrame:
    """Diagnosis rows with dictionary titles: kept with NULL titles when the code is
    unknown (``keep_unknown``), or dropped together with NULL codes otherwise."""
    dictionary = t.d_icd_diagnoses.select("icd9_code", "short_title", "long_title")
    how = "left" if keep_unknown else "inner"
    return t.diagnoses_icd.select("hadm_id", "seq_num", "icd9_code").join(dictionary, "icd9_code", how)


def admission_elements(t: HospitalTables, style: str = LOADER, tasks: int | None = None) -> DataFrame:
    """One row per admission: ``subject_id`` and the admission element struct."""
    tasks = tasks or _tasks(t)
    t = t.replace(**{table: t[table].repartition(tasks, "hadm_id") for table in ("admissions", "icustays", "diagnoses_icd")})
    stays = _sorted_list(t.icustays, "hadm_id", _STAY_FIELDS, "icustays")
    diagnoses = _sorted_list(
        titled_diagnoses(t, keep_unknown=(style == LOADER)), "hadm_id", _DIAGNOSIS_FIELDS, "diagnoses_icd"
    )
    joined = t.admissions.join(stays, "hadm_id", "left").join(diagnoses, "hadm_id", "left")
    element = F.struct(
        *[F.col(c) for c in schemas.ADMISSION_FIELDS],
        _children("icustays", style, schemas.ICUSTAY_ELEMENT).alias("icustays"),
        _children("diagnoses_icd", style, schemas.DIAGNOSIS_ELEMENT).alias("diagnoses_icd"),
    )
    return joined.select("subject_id", element.alias("admission"))


def nest_patients(t: HospitalTables, style: str = LOADER) -> DataFrame:
    """One document per patient.

    ``style='loader'`` (the canonical collection) adds ``_id`` = ``subject_id``,
    stores ``[]`` for a parent without children and keeps diagnoses whose
    code is NULL or unknown, with NULL titles. ``style='export'`` has no
    ``_id``, stores NULL for no children and drops diagnoses without a
    dictionary match. Admissions whose patient does not exist are absent.
    """
    if style not in (LOADER, EXPORT):
        raise ValueError(f"unknown document style {style!r}")
    tasks = _tasks(t)
    admissions = admission_elements(t, style, tasks).repartition(tasks, "subject_id").groupBy("subject_id").agg(
        F.sort_array(F.collect_list("admission")).alias("admissions")
    )
    docs = t.patients.repartition(tasks, "subject_id").join(admissions, "subject_id", "left")
    patient_cols = [F.col(c) for c in schemas.PATIENT_FIELDS]
    if style == LOADER:
        arr_type = f"array<{schemas.ADMISSION_ELEMENT.simpleString()}>"
        return docs.select(
            F.col("subject_id").alias("_id"),
            *patient_cols,
            F.coalesce(F.col("admissions"), F.array().cast(arr_type)).alias("admissions"),
        )
    return docs.select(*patient_cols, F.col("admissions"))


def nest_patients_export(t: HospitalTables) -> DataFrame:
    """The export shape of :func:`nest_patients`."""
    return nest_patients(t, style=EXPORT)


def note_documents(t: HospitalTables) -> DataFrame:
    """One flat note document per note row, without the surrogate ``row_id``."""
    return t.noteevents.select([f.name for f in schemas.NOTE_DOCUMENT.fields])


def nest_records(incoming, dictionary: DataFrame) -> DataFrame:
    """Patient documents built from flattened incoming records, one per record.

    Children are matched to their admission by position within the record
    (``doc_id``, ``adm_pos``), since incoming keys may be NULL or repeated;
    arrays keep the record's order. Titles come from the dictionary by the
    repaired code (NULL when unknown); absent or null arrays become empty.
    """
    titles = dictionary.select("icd9_code", "short_title", "long_title")
    by_admission = ["doc_id", "adm_pos"]
    stays = incoming.icustays.groupBy(*by_admission).agg(
        F.sort_array(F.collect_list(F.struct("child_pos", F.struct(*_STAY_FIELDS).alias("e")))).alias("icustays")
    )
    diagnoses = (
        incoming.diagnoses_icd.select(*by_admission, "child_pos", "seq_num", "icd9_code")
        .join(titles, "icd9_code", "left")
        .groupBy(*by_admission)
        .agg(
            F.sort_array(F.collect_list(F.struct("child_pos", F.struct(*_DIAGNOSIS_FIELDS).alias("e")))).alias(
                "diagnoses_icd"
            )
        )
    )
    admissions = (
        incoming.admissions.join(stays, by_admission, "left")
        .join(diagnoses, by_admission, "left")
        .select(
            "doc_id",
            F.struct(
                "adm_pos",
                F.struct(
                    *[F.col(c) for c in schemas.ADMISSION_FIELDS],
                    F.col("icustays"),
                    F.col("diagnoses_icd"),
                ).alias("e"),
            ).alias("adm"),
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("adm")).alias("admissions"))
    )
    docs = incoming.patients.join(admissions, "doc_id", "left")
    element = schemas.ADMISSION_ELEMENT
    ordered = F.transform(
        F.coalesce(F.col("admissions"), F.array()),
        lambda a: F.struct(
            *[a["e"][c].alias(c) for c in schemas.ADMISSION_FIELDS],
            F.coalesce(F.transform(a["e"]["icustays"], lambda s: s["e"]), F.array()).alias("icustays"),
            F.coalesce(F.transform(a["e"]["diagnoses_icd"], lambda d: d["e"]), F.array()).alias("diagnoses_icd"),
        ),
    )
    return docs.select(
        "doc_id",
        F.col("subject_id").alias("_id"),
        *[F.col(c) for c in schemas.PATIENT_FIELDS],
        ordered.cast(f"array<{element.simpleString()}>").alias("admissions"),
    )
