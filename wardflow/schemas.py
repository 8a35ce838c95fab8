"""Declared schemas of the hospital tables, the incoming records and the documents.

Every reader in the package binds data to these types instead of inferring
them. Ids are 64-bit, flags and small counters 32-bit, times carry no time
zone (``timestamp_ntz``) and the ICU length of stay is ``decimal(10,4)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()
LOS = DecimalType(10, 4)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PATIENTS = _schema(
    ("row_id", ID),
    ("subject_id", ID),
    ("gender", TEXT),
    ("dob", TIME),
    ("dod", TIME),
    ("dod_hosp", TIME),
    ("dod_ssn", TIME),
    ("expire_flag", INT),
)

ADMISSIONS = _schema(
    ("row_id", ID),
    ("subject_id", ID),
    ("hadm_id", ID),
    ("admittime", TIME),
    ("dischtime", TIME),
    ("deathtime", TIME),
    ("admission_type", TEXT),
    ("admission_location", TEXT),
    ("discharge_location", TEXT),
    ("insurance", TEXT),
    ("language", TEXT),
    ("religion", TEXT),
    ("marital_status", TEXT),
    ("ethnicity", TEXT),
    ("edregtime", TIME),
    ("edouttime", TIME),
    ("diagnosis", TEXT),
    ("hospital_expire_flag", INT),
    ("has_chartevents_data", INT),
)

ICUSTAYS = _schema(
    ("row_id", ID),
    ("subject_id", ID),
    ("hadm_id", ID),
    ("icustay_id", ID),
    ("dbsource", TEXT),
    ("first_careunit", TEXT),
    ("last_careunit", TEXT),
    ("first_wardid", INT),
    ("last_wardid", INT),
    ("intime", TIME),
    ("outtime", TIME),
    ("los", LOS),
)

NOTEEVENTS = _schema(
    ("row_id", ID),
    ("subject_id", ID),
    ("hadm_id", ID),
    ("chartdate", DATE),
    ("charttime", TIME),
    ("storetime", TIME),
    ("category", TEXT),
    ("description", TEXT),
    ("cgid", INT),
    ("iserror", INT),
    ("text", TEXT),
)

D_ICD_DIAGNOSES = _schema(
    ("row_id", ID),
    ("icd9_code", TEXT),
    ("short_title", TEXT),
    ("long_title", TEXT),
)

DIAGNOSES_ICD = _schema(
    ("row_id", ID),
    ("subject_id", ID),
    ("hadm_id", ID),
    ("seq_num", INT),
    ("icd9_code", TEXT),
)

ICD9_CROSSWALK = _schema(("raw_code", TEXT), ("icd9_code", TEXT))

INCOMING_RECORDS = _schema(("doc_id", ID), ("body", TEXT))

# The six hospital tables in their declared column order.
TABLE_SCHEMAS: dict[str, StructType] = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "icustays": ICUSTAYS,
    "noteevents": NOTEEVENTS,
    "d_icd_diagnoses": D_ICD_DIAGNOSES,
    "diagnoses_icd": DIAGNOSES_ICD,
}

# The five record tables, parents before children; the dictionary is reference data.
RECORD_TABLES = ("patients", "admissions", "icustays", "diagnoses_icd", "noteevents")

# Columns declared NOT NULL: every row_id, subject_id outside the dictionary,
# hadm_id outside patients, icustay_id and the dictionary's code.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "patients": ("row_id", "subject_id"),
    "admissions": ("row_id", "subject_id", "hadm_id"),
    "icustays": ("row_id", "subject_id", "hadm_id", "icustay_id"),
    "noteevents": ("row_id", "subject_id", "hadm_id"),
    "d_icd_diagnoses": ("row_id", "icd9_code"),
    "diagnoses_icd": ("row_id", "subject_id", "hadm_id"),
}

# Business keys declared UNIQUE besides the row_id primary key.
UNIQUE_COLUMNS: dict[str, str] = {
    "patients": "subject_id",
    "admissions": "hadm_id",
    "icustays": "icustay_id",
    "d_icd_diagnoses": "icd9_code",
}

# Declared maximum lengths, in characters, of the text columns (note text is unbounded).
TEXT_LENGTHS: dict[str, int] = {
    "gender": 1,
    "dbsource": 20,
    "icd9_code": 10,
    "ethnicity": 100,
    "diagnosis": 255,
    "description": 255,
    "long_title": 255,
}
DEFAULT_TEXT_LENGTH = 50

# Declared foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("admissions", "subject_id", "patients", "subject_id"),
    ("icustays", "subject_id", "patients", "subject_id"),
    ("noteevents", "subject_id", "patients", "subject_id"),
    ("diagnoses_icd", "subject_id", "patients", "subject_id"),
    ("icustays", "hadm_id", "admissions", "hadm_id"),
    ("noteevents", "hadm_id", "admissions", "hadm_id"),
    ("diagnoses_icd", "hadm_id", "admissions", "hadm_id"),
    ("diagnoses_icd", "icd9_code", "d_icd_diagnoses", "icd9_code"),
)


def text_length_limit(column: str) -> int | None:
    """Declared length limit of a text column, or None for unbounded note text."""
    if column == "text":
        return None
    return TEXT_LENGTHS.get(column, DEFAULT_TEXT_LENGTH)


def declared_schema(table: str) -> StructType:
    """The table's schema with the declared NOT NULL flags applied."""
    required = set(REQUIRED_COLUMNS[table])
    return StructType(
        [StructField(f.name, f.dataType, f.name not in required) for f in TABLE_SCHEMAS[table]]
    )


# Patient document shape: admissions nest ICU stays and titled diagnoses.
ICUSTAY_ELEMENT = StructType([f for f in ICUSTAYS.fields if f.name not in ("row_id", "subject_id", "hadm_id")])
DIAGNOSIS_ELEMENT = _schema(
    ("seq_num", INT),
    ("icd9_code", TEXT),
    ("short_title", TEXT),
    ("long_title", TEXT),
)
ADMISSION_FIELDS = tuple(f.name for f in ADMISSIONS.fields if f.name not in ("row_id", "subject_id"))
ADMISSION_ELEMENT = StructType(
    [f for f in ADMISSIONS.fields if f.name in ADMISSION_FIELDS]
    + [
        StructField("icustays", ArrayType(ICUSTAY_ELEMENT, True), True),
        StructField("diagnoses_icd", ArrayType(DIAGNOSIS_ELEMENT, True), True),
    ]
)
PATIENT_FIELDS = tuple(f.name for f in PATIENTS.fields if f.name != "row_id")
PATIENT_DOCUMENT = StructType(
    [StructField("_id", ID, True)]
    + [f for f in PATIENTS.fields if f.name in PATIENT_FIELDS]
    + [StructField("admissions", ArrayType(ADMISSION_ELEMENT, True), True)]
)
NOTE_DOCUMENT = StructType([f for f in NOTEEVENTS.fields if f.name != "row_id"])
