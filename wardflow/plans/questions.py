"""The twenty clinical questions, answered over the relational tables.

Each question takes the table bundle and keyword parameters whose defaults
are the standard report's values. Existence tests are semi or anti joins,
so a patient with many matching notes is never multiplied and never
shuffled more than once; counts are aggregated before they are joined to
patients, so the partial aggregation absorbs a patient who owns a large
share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.tables import HospitalTables

_PATIENT_COLUMNS = [f.name for f in schemas.PATIENTS.fields]
_ADMISSION_COLUMNS = [f.name for f in schemas.ADMISSIONS.fields]
_SAMPLE_NOTE_COLUMNS = ["chartdate", "storetime", "category", "description", "text"]


def keyword_spellings(keyword: str) -> tuple[str, str, str]:
    """The lower, Title and UPPER spellings a keyword search accepts."""
    lower = keyword.lower()
    return lower, lower[:1].upper() + lower[1:], keyword.upper()


def contains_any_spelling(text: Column, keyword: str) -> Column:
    """True when ``text`` holds one of the keyword's three spellings anywhere."""
    low, title, up = keyword_spellings(keyword)
    return text.contains(low) | text.contains(title) | text.contains(up)


def not_in_error(iserror: Column) -> Column:
    """NULL or any value but 1: the note is not marked in error."""
    return ~iserror.eqNullSafe(F.lit(1))


def patient_count(t: HospitalTables) -> DataFrame:
    """Number of patients rows, as ``total_patients``."""
    return t.patients.agg(F.count(F.lit(1)).alias("total_patients"))


def patient_roster(t: HospitalTables) -> DataFrame:
    """Every patient's id, birth date and gender, by id."""
    return t.patients.select(
        F.col("subject_id").alias("patient_id"), F.col("dob").alias("date_of_birth"), "gender"
    ).orderBy("patient_id")


def admission_history(t: HospitalTables, subject_id: int = 10006) -> DataFrame:
    """One patient's admissions, all columns, by admission time (NULL last) then ``hadm_id``."""
    return t.admissions.filter(F.col("subject_id") == subject_id).orderBy(
        F.col("admittime").asc_nulls_last(), F.col("hadm_id").asc_nulls_last()
    )


def admissions_per_patient(t: HospitalTables) -> DataFrame:
    """Admissions per patient id found in admissions, most admitted first."""
    return (
        t.admissions.groupBy(F.col("subject_id").alias("patient_id"))
        .agg(F.count(F.lit(1)).alias("number_of_admissions"))
        .orderBy(F.col("number_of_admissions").desc(), F.col("patient_id").asc())
    )


def discharged_to(t: HospitalTables, location: str = "HOME") -> DataFrame:
    """Patients with an admission discharged to exactly ``location``, by id."""
    matching = t.admissions.filter(F.col("discharge_location") == location).select("subject_id")
    return (
        t.patients.join(matching, "subject_id", "left_semi")
        .select(F.col("subject_id").alias("patient_id"), "gender", F.col("dob").alias("date_of_birth"))
        .orderBy("patient_id")
    )


def insured_by(t: HospitalTables, insurance: str = "Private") -> DataFrame:
    """One row per (patient, admission paid by exactly ``insurance``)."""
    paid = t.admissions.filter(F.col("insurance") == insurance).select("subject_id", "insurance")
    return t.patients.select("subject_id", "gender", "dob").join(paid, "subject_id").select(
        "subject_id", "gender", "dob", "insurance"
    )


def icu_transfers(t: HospitalTables) -> DataFrame:
    """Distinct ICU stays whose two (non-NULL) care units differ, with the stay's patient."""
    moved = t.icustays.filter(F.col("first_careunit") != F.col("last_careunit")).select(
        "subject_id",
        "icustay_id",
        F.col("first_careunit").alias("transfer_from"),
        F.col("last_careunit").alias("transfer_to"),
    )
    return (
        t.patients.select("subject_id", "gender", "dob")
        .join(moved, "subject_id")
        .select("subject_id", "gender", "dob", "icustay_id", "transfer_from", "transfer_to")
        .distinct()
    )


def repeat_icu_patients(t: HospitalTables, more_than: int = 1) -> DataFrame:
    """Patients with more than ``more_than`` ICU stays, matched by the stay's ``subject_id``."""
    counts = (
        t.icustays.groupBy("subject_id")
        .agg(F.count(F.lit(1)).alias("icu_stay_count"))
        .filter(F.col("icu_stay_count") > more_than)
    )
    return t.patients.select("subject_id", "gender", "dob").join(counts, "subject_id")


def stays_in_unit(t: HospitalTables, unit: str = "MICU") -> DataFrame:
    """One row per ICU stay that began and ended in ``unit``, with its patient."""
    stays = t.icustays.filter((F.col("first_careunit") == unit) & (F.col("last_careunit") == unit)).select(
        "subject_id", "first_careunit", "last_careunit"
    )
    return t.patients.select("subject_id", "gender", "dob").join(stays, "subject_id").select(
        "subject_id", "gender", "dob", "first_careunit", "last_careunit"
    )


def admission_notes(t: HospitalTables, hadm_id: int = 104697) -> DataFrame:
    """The notes of one existing admission."""
    admission = t.admissions.filter(F.col("hadm_id") == hadm_id).select("hadm_id")
    return (
        t.noteevents.filter(F.col("hadm_id") == hadm_id)
        .join(admission, "hadm_id", "left_semi")
        .select("hadm_id", "subject_id", "category", "description", "text")
    )


def first_notes(notes: DataFrame, category: str, n: int) -> DataFrame:
    """The first ``n`` notes of ``category`` by their five shown columns, NULLs last."""
    return (
        notes.filter(F.col("category") == category)
        .select(*_SAMPLE_NOTE_COLUMNS)
        .orderBy(*[F.col(c).asc_nulls_last() for c in _SAMPLE_NOTE_COLUMNS])
        .limit(n)
    )


def sample_notes(t: HospitalTables, category: str = "Discharge summary", n: int = 10) -> DataFrame:
    """A fixed number of notes of one category, in a total order."""
    return first_notes(t.noteevents, category, n)


def count_notes_per_admission(notes: DataFrame) -> DataFrame:
    """Notes per non-NULL ``hadm_id``, most documented first."""
    return (
        notes.filter(F.col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(F.count(F.lit(1)).alias("note_count"))
        .orderBy(F.col("note_count").desc(), F.col("hadm_id").asc())
    )


def notes_per_admission(t: HospitalTables) -> DataFrame:
    """Notes per admission id found in the notes."""
    return count_notes_per_admission(t.noteevents)


def patient_diagnoses(t: HospitalTables, subject_id: int = 10006) -> DataFrame:
    """One patient's diagnoses whose code is in the dictionary, with its titles."""
    dictionary = t.d_icd_diagnoses.select("icd9_code", "short_title", "long_title")
    return (
        t.diagnoses_icd.filter(F.col("subject_id") == subject_id)
        .select("subject_id", "icd9_code")
        .join(dictionary, "icd9_code")
        .select("subject_id", "icd9_code", "short_title", "long_title")
    )


def top_diagnoses(t: HospitalTables, k: int = 5) -> DataFrame:
    """The ``k`` most frequent dictionary codes, unknown codes pooled in one untitled group.

    Rows are counted per raw code first, so a code holding a large share of
    all diagnoses is summed map-side and only one row per distinct code
    meets the dictionary.
    """
    per_code = t.diagnoses_icd.groupBy("icd9_code").agg(F.count("icd9_code").alias("n"))
    dictionary = t.d_icd_diagnoses.select(F.col("icd9_code").alias("dict_code"), "short_title", "long_title")
    grouped = (
        per_code.join(dictionary, per_code["icd9_code"] == dictionary["dict_code"], "left")
        .groupBy("dict_code", "short_title", "long_title")
        .agg(F.sum("n").cast("bigint").alias("diagnosis_count"))
    )
    return (
        grouped.orderBy(
            F.col("diagnosis_count").desc(),
            F.col("dict_code").asc_nulls_last(),
            F.col("short_title").asc_nulls_last(),
            F.col("long_title").asc_nulls_last(),
        )
        .limit(k)
        .select("diagnosis_count", "short_title", "long_title")
    )


def icu_admissions_with(t: HospitalTables, code: str = "401.9") -> DataFrame:
    """Admissions with an ICU stay and a diagnosis coded exactly ``code``."""
    coded = t.diagnoses_icd.filter(F.col("icd9_code") == code).select("hadm_id")
    return (
        t.admissions.join(t.icustays.select("hadm_id"), "hadm_id", "left_semi")
        .join(coded, "hadm_id", "left_semi")
        .select(*_ADMISSION_COLUMNS)
    )


def never_in_icu(t: HospitalTables) -> DataFrame:
    """Patients no ICU stay names by its ``subject_id``."""
    return t.patients.join(t.icustays.select("subject_id"), "subject_id", "left_anti").select(*_PATIENT_COLUMNS)


def _admissions_with_notes(t: HospitalTables, notes: DataFrame) -> DataFrame:
    return t.admissions.select("subject_id", "hadm_id").join(notes.select("hadm_id"), "hadm_id", "left_semi")


def admissions_with_note(t: HospitalTables, category: str = "Radiology") -> DataFrame:
    """Admissions with a note of ``category``, with the admission's patient and gender."""
    admissions = _admissions_with_notes(t, t.noteevents.filter(F.col("category") == category))
    return (
        t.patients.select("subject_id", "gender")
        .join(admissions, "subject_id")
        .select("subject_id", "gender", "hadm_id")
        .distinct()
    )


def patients_with_keyword(t: HospitalTables, category: str = "Radiology", keyword: str = "chest") -> DataFrame:
    """Patients with a ``category`` note whose text holds the keyword in one of three spellings."""
    notes = t.noteevents.filter((F.col("category") == category) & contains_any_spelling(F.col("text"), keyword))
    admissions = _admissions_with_notes(t, notes)
    return t.patients.join(admissions.select("subject_id"), "subject_id", "left_semi").select(*_PATIENT_COLUMNS)


def valid_discharge_summaries(t: HospitalTables) -> DataFrame:
    """Admissions with a discharge summary not marked in error, with the patient's birth date."""
    notes = t.noteevents.filter((F.col("category") == "Discharge summary") & not_in_error(F.col("iserror")))
    admissions = _admissions_with_notes(t, notes)
    return (
        t.patients.select("subject_id", "dob")
        .join(admissions, "subject_id")
        .select("subject_id", "hadm_id", "dob")
        .distinct()
    )


def admissions_with_any_note(t: HospitalTables, categories: Sequence[str] = ("Radiology", "ECG")) -> DataFrame:
    """Admissions of existing patients with a note in any of ``categories``."""
    admissions = _admissions_with_notes(t, t.noteevents.filter(F.col("category").isin(list(categories))))
    return (
        admissions.join(t.patients.select("subject_id"), "subject_id", "left_semi")
        .select("subject_id", "hadm_id")
        .distinct()
    )


def _summaries(t: HospitalTables, fanout: bool, subject_id: int | None) -> DataFrame:
    patients = t.patients
    admissions = t.admissions
    if subject_id is not None:
        patients = patients.filter(F.col("subject_id") == subject_id)
        admissions = admissions.filter(F.col("subject_id") == subject_id)
    stays = t.icustays.select("hadm_id", "icustay_id")
    diagnoses = t.diagnoses_icd.filter(F.col("seq_num").isNotNull()).select("hadm_id")
    keys = admissions.select("subject_id", "hadm_id").distinct()
    if subject_id is not None:
        hadm_ids = keys.select("hadm_id")
        stays = stays.join(hadm_ids, "hadm_id", "left_semi")
        diagnoses = diagnoses.join(hadm_ids, "hadm_id", "left_semi")

    stay_counts = stays.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("s"))
    diagnosis_counts = diagnoses.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("d"))
    per_admission = keys.join(stay_counts, "hadm_id", "left").join(diagnosis_counts, "hadm_id", "left")
    s = F.coalesce(F.col("s"), F.lit(0))
    d = F.coalesce(F.col("d"), F.lit(0))
    weight = F.when(s > 0, s).otherwise(F.lit(1)) if fanout else F.lit(1)
    per_patient = per_admission.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("total_admissions"), F.sum(d * weight).alias("total_diagnoses")
    )
    distinct_stays = (
        keys.join(stays, "hadm_id")
        .groupBy("subject_id")
        .agg(F.countDistinct("icustay_id").alias("total_icu_stays"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        patients.select("subject_id", "gender", "dob")
        .join(per_patient, "subject_id", "left")
        .join(distinct_stays, "subject_id", "left")
        .select(
            "subject_id",
            "gender",
            "dob",
            F.coalesce(F.col("total_admissions").cast("bigint"), zero).alias("total_admissions"),
            F.coalesce(F.col("total_icu_stays").cast("bigint"), zero).alias("total_icu_stays"),
            F.coalesce(F.col("total_diagnoses").cast("bigint"), zero).alias("total_diagnoses"),
        )
    )


def patient_summary(t: HospitalTables, subject_id: int = 10104, fanout: bool = True) -> DataFrame:
    """One patient's admission, ICU stay and diagnosis totals.

    With ``fanout`` (the relational report's definition) an admission's
    diagnoses are counted once per ICU stay of that admission; without it,
    once each.
    """
    return _summaries(t, fanout, subject_id)


def patient_summary_all(t: HospitalTables, fanout: bool = True) -> DataFrame:
    """The totals of :func:`patient_summary` for every patient at once."""
    return _summaries(t, fanout, None)
