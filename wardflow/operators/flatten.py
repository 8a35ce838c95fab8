"""Flatten incoming nested JSON records into typed table rows.

Incoming patient records nest admissions, and admissions nest ICU stays
and diagnoses. Each body is parsed once with a declared schema; nested
arrays are parsed as raw element text so that each level can tell an
absent key (which takes a default: 0 for the flags, ``''`` for note text)
from an explicit null (which stays NULL). Children take their parents'
keys; titles and embedded notes are dropped; codes are repaired through the
crosswalk. Rows keep their record and array positions (``doc_id``,
``adm_pos``, ``child_pos``) so ids can follow arrival order.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wardflow import schemas
from wardflow.functions.codes import repair_codes
from wardflow.functions.jsonkeys import has_key, present_keys
from wardflow.functions.rowids import with_dense_ids
from wardflow.session import written
from wardflow.tables import conform

# Flags that default to 0 when their key is absent.
_PATIENT_FLAGS = ("expire_flag",)
_ADMISSION_FLAGS = ("hospital_expire_flag", "has_chartevents_data")


def _json_schema(schema, drop: tuple[str, ...], extra: str = "") -> str:
    """A parse schema: ids and ints typed, times, dates and decimals read as text."""
    parts = []
    for f in schema.fields:
        if f.name in drop:
            continue
        dtype = f.dataType
        text = dtype in (schemas.TIME, schemas.DATE) or dtype == schemas.LOS or dtype == schemas.TEXT
        parts.append(f"`{f.name}` {'string' if text else dtype.simpleString()}")
    return ", ".join(parts) + (f", {extra}" if extra else "")


_PATIENT_SCHEMA = _json_schema(schemas.PATIENTS, ("row_id",), "admissions array<string>")
_ADMISSION_SCHEMA = _json_schema(
    schemas.ADMISSIONS, ("row_id", "subject_id"), "icustays array<string>, diagnoses_icd array<string>"
)
_STAY_SCHEMA = _json_schema(schemas.ICUSTAYS, ("row_id", "subject_id", "hadm_id"))
_DIAGNOSIS_SCHEMA = "seq_num int, icd9_code string"
_NOTE_SCHEMA = _json_schema(schemas.NOTEEVENTS, ("row_id",))


def _typed(parsed: str, schema, names) -> list[Column]:
    """Cast parsed text fields to the table's types; a value that does not parse fails the job."""
    types = {f.name: f.dataType for f in schema.fields}
    return [_cast_or_fail(F.col(f"{parsed}.{n}"), types[n], n).alias(n) for n in names]


def _cast_or_fail(value: Column, to: DataType, name: str) -> Column:
    cast = value.try_cast(to)
    problem = F.raise_error(F.concat(F.lit(f"{name} does not parse: "), value.cast("string"))).cast(to)
    return F.when(value.isNotNull() & cast.isNull(), problem).otherwise(cast)


def _code_text(element: Column, code: Column) -> Column:
    """A code's text. A JSON number such as 79.0 is a whole number; the text "401.0" is a code with a dot."""
    whole = element.rlike(r'"icd9_code"\s*:\s*[0-9]+\.0+\s*[,}]')
    return F.when(whole, F.regexp_replace(code, r"\.0+$", "")).otherwise(code)


def _object_or_fail(obj: Column, what: str) -> Column:
    """The parsed keys of ``obj``; fails the job when ``obj`` is not a JSON object."""
    keys = present_keys(obj)
    return F.when(keys.isNull(), F.raise_error(F.lit(f"malformed {what} record: not a JSON object"))).otherwise(keys)


def _elements(df: DataFrame, array_col: str, pos_name: str, elem_name: str, keep: list[str]) -> DataFrame:
    """Explode an array of raw JSON texts with positions, keeping only object elements."""
    exploded = df.select(*keep, F.posexplode(array_col).alias(pos_name, elem_name))
    return exploded.filter(present_keys(F.col(elem_name)).isNotNull())


@dataclasses.dataclass(frozen=True)
class IncomingPatients:
    """Rows flattened from incoming patient records, before ids are numbered.

    Every frame carries ``doc_id`` and array positions for ordering.
    """

    patients: DataFrame
    admissions: DataFrame
    icustays: DataFrame
    diagnoses_icd: DataFrame


def parse_patient_records(patient_json: DataFrame, crosswalk: DataFrame) -> IncomingPatients:
    """Flatten ``(doc_id, body)`` patient records into typed rows at four levels."""
    # A filter, unlike a column, is part of all four tables: a damaged record fails each of them.
    parsed = patient_json.filter(_object_or_fail(F.col("body"), "patient").isNotNull()).select(
        "doc_id",
        F.from_json("body", _PATIENT_SCHEMA).alias("p"),
        _object_or_fail(F.col("body"), "patient").alias("k"),
    )
    patient_names = [f.name for f in schemas.PATIENTS.fields if f.name != "row_id"]
    patients = parsed.select(
        "doc_id",
        *[
            (
                F.when(has_key(F.col("k"), n), F.col(f"p.{n}")).otherwise(F.lit(0)).alias(n)
                if n in _PATIENT_FLAGS
                else _cast_or_fail(F.col(f"p.{n}"), schemas.PATIENTS[n].dataType, n).alias(n)
            )
            for n in patient_names
        ],
    )

    adm_raw = _elements(
        parsed.select("doc_id", F.col("p.subject_id").alias("subject_id"), F.col("p.admissions").alias("arr")),
        "arr",
        "adm_pos",
        "adm",
        ["doc_id", "subject_id"],
    ).select(
        "doc_id",
        "subject_id",
        "adm_pos",
        F.from_json("adm", _ADMISSION_SCHEMA).alias("a"),
        present_keys(F.col("adm")).alias("k"),
    )
    admission_names = [f.name for f in schemas.ADMISSIONS.fields if f.name not in ("row_id", "subject_id")]
    admissions = adm_raw.select(
        "doc_id",
        "adm_pos",
        "subject_id",
        *[
            (
                F.when(has_key(F.col("k"), n), F.col(f"a.{n}")).otherwise(F.lit(0)).alias(n)
                if n in _ADMISSION_FLAGS
                else _cast_or_fail(F.col(f"a.{n}"), schemas.ADMISSIONS[n].dataType, n).alias(n)
            )
            for n in admission_names
        ],
    )

    parents = adm_raw.select(
        "doc_id",
        "adm_pos",
        "subject_id",
        F.col("a.hadm_id").alias("hadm_id"),
        F.col("a.icustays").alias("icustays"),
        F.col("a.diagnoses_icd").alias("diagnoses_icd"),
    )
    stay_names = [f.name for f in schemas.ICUSTAYS.fields if f.name not in ("row_id", "subject_id", "hadm_id")]
    icustays = (
        _elements(parents, "icustays", "child_pos", "s", ["doc_id", "adm_pos", "subject_id", "hadm_id"])
        .select("doc_id", "adm_pos", "child_pos", "subject_id", "hadm_id", F.from_json("s", _STAY_SCHEMA).alias("s"))
        .select("doc_id", "adm_pos", "child_pos", "subject_id", "hadm_id", *_typed("s", schemas.ICUSTAYS, stay_names))
    )
    diagnoses = (
        _elements(parents, "diagnoses_icd", "child_pos", "d", ["doc_id", "adm_pos", "subject_id", "hadm_id"])
        .select(
            *("doc_id", "adm_pos", "child_pos", "subject_id", "hadm_id", F.col("d").alias("element")),
            F.from_json("d", _DIAGNOSIS_SCHEMA).alias("d"),
        )
        .select(
            "doc_id",
            "adm_pos",
            "child_pos",
            "subject_id",
            "hadm_id",
            F.col("d.seq_num").alias("seq_num"),
            _code_text(F.col("element"), F.col("d.icd9_code")).alias("raw_code"),
        )
    )
    diagnoses = repair_codes(diagnoses, "raw_code", crosswalk)
    return IncomingPatients(patients, admissions, icustays, diagnoses)


def read_patient_records(patient_json: DataFrame, crosswalk: DataFrame) -> IncomingPatients:
    """:func:`parse_patient_records`, written out: what follows reads typed rows and never parses a record again."""
    parsed = parse_patient_records(patient_json, crosswalk)
    return IncomingPatients(*[written(getattr(parsed, f.name), "parsed") for f in dataclasses.fields(parsed)])


def normalize_icd9_codes(patient_json: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every diagnosis element of the incoming records with its raw and repaired code."""
    dx = parse_patient_records(patient_json, crosswalk).diagnoses_icd
    return dx.select("doc_id", "hadm_id", "seq_num", "raw_code", "icd9_code")


_PATIENT_ORDER = ["doc_id"]
_ADMISSION_ORDER = ["doc_id", "adm_pos"]
_CHILD_ORDER = ["doc_id", "adm_pos", "child_pos"]


@dataclasses.dataclass(frozen=True)
class FlatPatients:
    """The four typed tables flattened from incoming patient records."""

    patients: DataFrame
    admissions: DataFrame
    icustays: DataFrame
    diagnoses_icd: DataFrame


def number_rows(incoming: IncomingPatients, first_ids: dict[str, int | Column] | None = None) -> FlatPatients:
    """Give each table dense row ids in record then array order and conform it to its schema."""
    first_ids = first_ids or {}

    def numbered(df: DataFrame, order: list[str], table: str) -> DataFrame:
        ids = with_dense_ids(df, order, first_id=first_ids.get(table, 1))
        return conform(ids, schemas.TABLE_SCHEMAS[table])

    return FlatPatients(
        numbered(incoming.patients, _PATIENT_ORDER, "patients"),
        numbered(incoming.admissions, _ADMISSION_ORDER, "admissions"),
        numbered(incoming.icustays, _CHILD_ORDER, "icustays"),
        numbered(incoming.diagnoses_icd, _CHILD_ORDER, "diagnoses_icd"),
    )


def flatten_patients(patient_json: DataFrame, crosswalk: DataFrame) -> FlatPatients:
    """Incoming patient records as four typed tables with row ids 1..N each."""
    return number_rows(parse_patient_records(patient_json, crosswalk))


def parse_note_records(note_json: DataFrame) -> DataFrame:
    """Typed note rows (no ``row_id``) with ``doc_id``; absent iserror gives 0, absent text ''."""
    parsed = note_json.select(
        "doc_id",
        F.from_json("body", _NOTE_SCHEMA).alias("n"),
        _object_or_fail(F.col("body"), "note").alias("k"),
    )
    names = [f.name for f in schemas.NOTEEVENTS.fields if f.name != "row_id"]
    defaults = {"iserror": F.lit(0), "text": F.lit("")}
    return parsed.select(
        "doc_id",
        *[
            (
                F.when(has_key(F.col("k"), n), _cast_or_fail(F.col(f"n.{n}"), schemas.NOTEEVENTS[n].dataType, n))
                .otherwise(defaults[n])
                .alias(n)
                if n in defaults
                else _cast_or_fail(F.col(f"n.{n}"), schemas.NOTEEVENTS[n].dataType, n).alias(n)
            )
            for n in names
        ],
    )


def flatten_notes(note_json: DataFrame, first_id: int | Column = 1) -> DataFrame:
    """Incoming note records as typed note rows, row ids dense in ``doc_id`` order."""
    return conform(with_dense_ids(parse_note_records(note_json), ["doc_id"], first_id=first_id), schemas.NOTEEVENTS)
