"""Appends, updates and key checks that produce the next state of the tables.

File tables have no UPDATE or DELETE, so every mutation returns the new
table state as a DataFrame and a store writes it as a new version. Key
checks are joins against the distinct keys of the existing table and
counts of each key within the batch, so no key list is ever collected.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.functions.rowids import with_dense_ids
from wardflow.operators.flatten import IncomingPatients
from wardflow.session import written
from wardflow.tables import HospitalTables, conform

REPEATED_IN_BATCH = "repeated_in_batch"
ALREADY_PRESENT = "already_present"
NULL_KEY = "null_key"
PARENT_REFUSED = "parent_refused"
PARENT_MISSING = "parent_missing"


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows where ``condition`` is true; a NULL condition changes nothing."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()})


def update_note_text(notes: DataFrame, text: str, row_id: int = 2, category: str = "Radiology") -> DataFrame:
    """Every note, with ``text`` set where row_id and category match exactly."""
    condition = (F.col("row_id") == row_id) & (F.col("category") == category)
    return update_where(notes, condition, {"text": F.lit(text)})


def max_row_id(df: DataFrame) -> int:
    """The largest ``row_id`` of a table, 0 when it is empty (one scalar to the driver)."""
    value = df.agg(F.max("row_id")).first()[0]
    return int(value or 0)


# Record acceptance for nested patient records.


def _present_keys(table: DataFrame, batch: DataFrame, key: str, table_key: str | None = None) -> DataFrame:
    """Distinct keys of ``batch`` that ``table`` already holds.

    The large table is first semi-joined with the batch's keys, so only
    matching keys are shuffled and deduplicated, never the whole key column.
    """
    wanted = batch.select(key).filter(F.col(key).isNotNull()).distinct()
    held = table.select(F.col(table_key or key).alias(key)).filter(F.col(key).isNotNull())
    return held.join(wanted, key, "left_semi").distinct()


def _key_status(
    rows: DataFrame, key: str, existing: DataFrame | None, copies: DataFrame | None = None
) -> DataFrame:
    """``rows`` with ``reason``: why its own key refuses it, NULL when the key is acceptable.

    ``copies`` (``key``, ``_copies``) gives how many incoming elements carry
    each key when ``rows`` is only part of the incoming records; by default
    the copies are counted within ``rows``.
    """
    if copies is None:
        copies = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    out = rows.join(copies, key, "left")
    reason = F.when(F.col(key).isNull(), F.lit(NULL_KEY)).when(F.col("_copies") > 1, F.lit(REPEATED_IN_BATCH))
    if existing is not None:
        present = _present_keys(existing, rows, key).withColumn("_present", F.lit(True))
        out = out.join(present, key, "left")
        reason = reason.when(F.col("_present"), F.lit(ALREADY_PRESENT))
        out = out.withColumn("reason", reason).drop("_present")
    else:
        out = out.withColumn("reason", reason)
    return out.drop("_copies")


def _inherit(rows: DataFrame, parents: DataFrame, on: list[str]) -> DataFrame:
    """Refuse ``rows`` whose parent record (matched on ``on``) was refused."""
    refused = parents.filter(F.col("reason").isNotNull()).select(*on).distinct().withColumn("_parent_bad", F.lit(True))
    joined = rows.join(refused, on, "left")
    own = F.col("reason") if "reason" in rows.columns else F.lit(None).cast("string")
    return joined.withColumn("reason", F.coalesce(own, F.when(F.col("_parent_bad"), F.lit(PARENT_REFUSED)))).drop(
        "_parent_bad"
    )


@dataclasses.dataclass(frozen=True)
class Screened:
    """Incoming rows per table, each with ``reason`` (NULL when accepted)."""

    patients: DataFrame
    admissions: DataFrame
    icustays: DataFrame
    diagnoses_icd: DataFrame

    def accepted(self, table: str) -> DataFrame:
        return getattr(self, table).filter(F.col("reason").isNull()).drop("reason")

    def refused(self, table: str) -> DataFrame:
        return getattr(self, table).filter(F.col("reason").isNotNull())


def screen_patient_records(
    incoming: IncomingPatients,
    existing: HospitalTables | None = None,
    copies: dict[str, DataFrame] | None = None,
) -> Screened:
    """Decide which incoming records go in.

    A patient, admission or ICU stay is refused when its key is NULL,
    occurs in more than one record of the batch (all copies are refused),
    or, when ``existing`` tables are given, is already in its table. A
    refused record takes all its descendants with it; diagnoses have no key
    of their own and follow their admission. ``copies`` maps a key column
    to its copy counts over the whole batch when ``incoming`` is a part of it.
    """
    copies = copies or {}
    patients = _key_status(
        incoming.patients, "subject_id", existing.patients if existing else None, copies.get("subject_id")
    )
    admissions = _inherit(
        _key_status(incoming.admissions, "hadm_id", existing.admissions if existing else None, copies.get("hadm_id")),
        patients,
        ["doc_id"],
    )
    icustays = _inherit(
        _key_status(
            incoming.icustays, "icustay_id", existing.icustays if existing else None, copies.get("icustay_id")
        ),
        admissions,
        ["doc_id", "adm_pos"],
    )
    diagnoses = _inherit(incoming.diagnoses_icd, admissions, ["doc_id", "adm_pos"])
    return Screened(patients, admissions, icustays, diagnoses)


def _first_wins(rows: DataFrame, key: str, order: list[str], existing: DataFrame) -> DataFrame:
    """``rows`` with ``reason`` filled in where the key is missing, or stored already or by an earlier row that goes in."""
    rows = rows if "reason" in rows.columns else rows.withColumn("reason", F.lit(None).cast("string"))
    open_rows = rows.filter(F.col("reason").isNull() & F.col(key).isNotNull())
    first = open_rows.groupBy(key).agg(F.min(F.struct(*order)).alias("_first"))
    present = _present_keys(existing, open_rows, key).withColumn("_present", F.lit(True))
    joined = rows.join(first.join(present, key, "left"), key, "left")
    late = F.col("_present").isNotNull() | (F.struct(*order) != F.col("_first"))
    own = F.when(F.col(key).isNull(), F.lit(NULL_KEY)).when(late, F.lit(ALREADY_PRESENT))
    return joined.withColumn("reason", F.coalesce("reason", own)).drop("_first", "_present")


def screen_in_order(incoming: IncomingPatients, existing: HospitalTables) -> Screened:
    """Decide which incoming records go in if they are applied one after another.

    A patient, admission or ICU stay is refused when its key is NULL or
    already stored, by ``existing`` or by an earlier record that went in. A
    refused record takes all its descendants with it. Each level is written
    before the next one is judged by it.
    """
    patients = written(_first_wins(incoming.patients, "subject_id", _ORDER["patients"], existing.patients), "screened")
    admissions = _inherit(incoming.admissions, patients, ["doc_id"])
    admissions = written(_first_wins(admissions, "hadm_id", _ORDER["admissions"], existing.admissions), "screened")
    icustays = _inherit(incoming.icustays, admissions, ["doc_id", "adm_pos"])
    icustays = written(_first_wins(icustays, "icustay_id", _ORDER["icustays"], existing.icustays), "screened")
    diagnoses = written(_inherit(incoming.diagnoses_icd, admissions, ["doc_id", "adm_pos"]), "screened")
    return Screened(patients, admissions, icustays, diagnoses)


_ORDER = {
    "patients": ["doc_id"],
    "admissions": ["doc_id", "adm_pos"],
    "icustays": ["doc_id", "adm_pos", "child_pos"],
    "diagnoses_icd": ["doc_id", "adm_pos", "child_pos"],
}
PATIENT_TABLES = ("patients", "admissions", "icustays", "diagnoses_icd")


def numbered_accepted(
    screened: Screened, first_ids: Mapping[str, int] | None = None, tables: tuple[str, ...] = PATIENT_TABLES
) -> dict[str, DataFrame]:
    """Accepted rows of ``tables`` with dense row ids continuing from ``first_ids``, conformed."""
    first_ids = first_ids or {}
    out = {}
    for table in tables:
        numbered = with_dense_ids(screened.accepted(table), _ORDER[table], first_id=first_ids.get(table, 1))
        out[table] = conform(numbered, schemas.TABLE_SCHEMAS[table])
    return out


def refused_records(screened: Screened) -> DataFrame:
    """All refused rows as (table_name, doc_id, key, reason)."""
    keys = {"patients": "subject_id", "admissions": "hadm_id", "icustays": "icustay_id", "diagnoses_icd": "hadm_id"}
    result = None
    for table in PATIENT_TABLES:
        part = screened.refused(table).select(
            F.lit(table).alias("table_name"), "doc_id", F.col(keys[table]).alias("key"), "reason"
        )
        result = part if result is None else result.unionByName(part)
    return result


def screen_notes(notes: DataFrame, patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Notes with ``reason``: refused when their patient, or their non-NULL admission, is not written.

    Only ids meet the parent tables. The texts are joined by the note's own id as well, so the
    notes of one patient, or those without an admission, do not gather in one task.
    """
    ids = ["doc_id", "subject_id", "hadm_id"]
    keys = notes.select(*ids)
    no_patient = keys.join(patients.select("subject_id"), "subject_id", "left_anti")
    no_admission = keys.filter(F.col("hadm_id").isNotNull()).join(admissions.select("hadm_id"), "hadm_id", "left_anti")
    orphans = no_patient.unionByName(no_admission).distinct()
    orphans = orphans.select(*[F.col(c).alias(f"_{c}") for c in ids], F.lit(PARENT_MISSING).alias("reason"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ids]
    return notes.join(orphans, same, "left").drop(*[f"_{c}" for c in ids])


def append_report(screened: Screened) -> DataFrame:
    """Per table: rows appended and rows refused."""
    result = None
    for table in PATIENT_TABLES:
        part = getattr(screened, table).agg(
            F.count_if(F.col("reason").isNull()).cast("bigint").alias("appended"),
            F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("refused"),
        ).select(F.lit(table).alias("table_name"), "appended", "refused")
        result = part if result is None else result.unionByName(part)
    return result


def grow_tables(t: HospitalTables, screened: Screened) -> dict[str, DataFrame]:
    """The four patient tables with the accepted records appended, ids continuing from each maximum."""
    first = {table: max_row_id(t[table]) + 1 for table in PATIENT_TABLES}
    added = numbered_accepted(screened, first)
    return {table: t[table].unionByName(added[table]) for table in PATIENT_TABLES}


# Note batches.


def note_batch_violations(batch: DataFrame, patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Rows of a note batch that break a table rule: NULL keys, unknown parents, over-long text."""
    subjects = _present_keys(patients, batch, "subject_id").withColumn("_p", F.lit(True))
    stays = _present_keys(admissions, batch, "hadm_id").withColumn("_a", F.lit(True))
    joined = batch.join(subjects, "subject_id", "left").join(stays, "hadm_id", "left")
    bad = (
        F.col("subject_id").isNull()
        | F.col("hadm_id").isNull()
        | F.col("_p").isNull()
        | F.col("_a").isNull()
        | (F.length("category") > schemas.text_length_limit("category"))
        | (F.length("description") > schemas.text_length_limit("description"))
    )
    return joined.filter(bad).drop("_p", "_a")


def accepted_note_batch(t: HospitalTables, batch: DataFrame) -> DataFrame:
    """The rows that a note batch adds to the note table: all of them, or none if any breaks a rule.

    ``batch`` holds note rows without ids and a ``doc_id`` giving their
    order; ids continue from the table's maximum.
    """
    if not note_batch_violations(batch, t.patients, t.admissions).isEmpty():
        batch = batch.limit(0)
    numbered = with_dense_ids(batch, ["doc_id"], first_id=max_row_id(t.noteevents) + 1)
    return conform(numbered, schemas.NOTEEVENTS)


# Generic appends gated by the declared rules.


def batch_violations(t: HospitalTables, table: str, rows: DataFrame) -> DataFrame:
    """Rows of a batch for ``table`` that would break a declared rule once appended.

    Checked: NOT NULL columns, text lengths, primary and unique keys (against
    the table and within the batch) and foreign keys to parent tables
    (a NULL diagnosis code is allowed). Returns the offending rows with ``rule``.
    """
    schema = schemas.TABLE_SCHEMAS[table]
    batch = conform(rows, schema)
    problems: list[DataFrame] = []

    def flag(df: DataFrame, rule: str) -> None:
        problems.append(df.select(*[f.name for f in schema.fields]).withColumn("rule", F.lit(rule)))

    for column in schemas.REQUIRED_COLUMNS[table]:
        flag(batch.filter(F.col(column).isNull()), f"not_null:{column}")
    for field in schema.fields:
        limit = schemas.text_length_limit(field.name)
        if field.dataType == schemas.TEXT and limit is not None:
            flag(batch.filter(F.length(field.name) > limit), f"length:{field.name}")
    keys = ["row_id"] + ([schemas.UNIQUE_COLUMNS[table]] if table in schemas.UNIQUE_COLUMNS else [])
    for key in keys:
        flag(batch.join(_present_keys(t[table], batch, key), key, "left_semi"), f"key_present:{key}")
        repeated = batch.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key)
        flag(batch.join(repeated, key, "left_semi"), f"key_repeated:{key}")
    for child, column, parent, parent_column in schemas.FOREIGN_KEYS:
        if child != table:
            continue
        parent_keys = _present_keys(t[parent], batch, column, parent_column)
        flag(batch.filter(F.col(column).isNotNull()).join(parent_keys, column, "left_anti"), f"foreign_key:{column}")
    result = problems[0]
    for part in problems[1:]:
        result = result.unionByName(part)
    return result


def append_rows(t: HospitalTables, table: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` (any subset of the table's columns; the rest NULL) as one batch.

    The batch goes in only when no row breaks a declared rule. Returns the
    new table state and the violations (empty when the batch went in).
    """
    violations = batch_violations(t, table, rows)
    if violations.limit(1).count() > 0:
        return t[table], violations
    return t[table].unionByName(conform(rows, schemas.TABLE_SCHEMAS[table])), violations.limit(0)
