"""Loading and appending: incoming JSON records, note batches and the fixed example rows.

Every job writes its results into a :class:`~wardflow.sources.store.Store`
and returns a small report read back from what it wrote.
"""

from __future__ import annotations

import datetime
import decimal
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.functions.rowids import with_dense_ids
from wardflow.operators import mutate
from wardflow.operators.flatten import parse_note_records, parse_patient_records, read_patient_records
from wardflow.operators.nest import nest_patients, nest_records, note_documents
from wardflow.session import written
from wardflow.sources.documents import NOTE_COLLECTION, PATIENT_COLLECTION, write_documents
from wardflow.sources.store import Change, Store
from wardflow.sources.tables_io import TABLE_KEYS
from wardflow.tables import HospitalTables, conform

LOAD_TABLES = ("patients", "admissions", "icustays", "diagnoses_icd", "noteevents")
PROGRESS_TABLE = "_load_progress"
REJECTS_TABLE = "rejected_records"


def _plan_load(patient_json: DataFrame, note_json: DataFrame, crosswalk: DataFrame):
    """Per table: a function building the rows to write, and the refused rows; and the counts of both.

    Records are parsed and screened here, once, and written; all that follows
    reads the result. Numbering runs only for a table that is actually
    written; a resumed load does not renumber published tables.
    """
    judged = mutate.screen_patient_records(read_patient_records(patient_json, crosswalk))
    screened = mutate.Screened(*[written(getattr(judged, table), "screened") for table in mutate.PATIENT_TABLES])
    notes = written(
        mutate.screen_notes(
            parse_note_records(note_json), screened.accepted("patients"), screened.accepted("admissions")
        ),
        "screened",
    )
    accepted_notes = notes.filter(F.col("reason").isNull()).drop("reason")
    refused_notes = notes.filter(F.col("reason").isNotNull())

    def numbered(table: str) -> DataFrame:
        if table == "noteevents":
            return conform(with_dense_ids(accepted_notes, ["doc_id"]), schemas.NOTEEVENTS)
        return mutate.numbered_accepted(screened, tables=(table,))[table]

    builders = {table: (lambda table=table: numbered(table)) for table in LOAD_TABLES}
    builders[REJECTS_TABLE] = lambda: mutate.refused_records(screened).unionByName(
        refused_notes.select(
            F.lit("noteevents").alias("table_name"), "doc_id", F.col("subject_id").alias("key"), "reason"
        )
    )
    counts = None
    for table in LOAD_TABLES:
        rows = notes if table == "noteevents" else getattr(screened, table)
        part = rows.agg(
            F.count_if(F.col("reason").isNull()).cast("bigint").alias("rows_written"),
            F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rows_rejected"),
        ).select(F.lit(table).alias("table_name"), "rows_written", "rows_rejected")
        counts = part if counts is None else counts.unionByName(part)
    return builders, counts


def _done_tables(store: Store) -> set[str]:
    if not store.exists(PROGRESS_TABLE):
        return set()
    return {r["table_name"] for r in store.read(PROGRESS_TABLE).select("table_name").collect()}


def load_json_records(
    store: Store,
    patient_json: DataFrame,
    note_json: DataFrame,
    crosswalk: DataFrame,
    on_table_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load incoming patient and note records into five typed tables of ``store``.

    Records are flattened and their codes repaired; a patient, admission or
    ICU stay whose key is NULL or repeated within the batch is refused with
    its descendants, and a note whose patient or admission is not written is
    refused. Written ids run 1..N per table in record then array order, and
    refused rows are kept in ``rejected_records`` with their reason.

    The load can be stopped at any point and started again with the same
    inputs, also by another process: each table is published together with a
    record of it in a progress table, so a restart skips what is done and
    redoes the rest. Ids depend only on the inputs, so the result equals one
    uninterrupted run. ``on_table_written`` is called after each table.
    """
    done = _done_tables(store)
    pending = [table for table in (*LOAD_TABLES, REJECTS_TABLE) if table not in done]
    if pending:
        builders, counts = _plan_load(patient_json, note_json, crosswalk)
        report = {r["table_name"]: (r["rows_written"], r["rows_rejected"]) for r in counts.collect()}
        report[REJECTS_TABLE] = (sum(rejected for _, rejected in report.values()), 0)
    for table in pending:
        record = store.spark.createDataFrame(
            [(table, *report[table])], "table_name string, rows_written bigint, rows_rejected bigint"
        )
        with store.change() as change:
            keys = TABLE_KEYS.get(table, ())
            change.replace(table, builders[table](), cluster_by=keys, look_up_by=keys[1:])
            change.append(PROGRESS_TABLE, record)
        if on_table_written is not None:
            on_table_written(table)
    progress = store.read(PROGRESS_TABLE).filter(F.col("table_name").isin(list(LOAD_TABLES)))
    return progress.groupBy("table_name").agg(
        F.max("rows_written").alias("rows_written"), F.max("rows_rejected").alias("rows_rejected")
    )


def append_incoming_patients(
    store: Store, t: HospitalTables, patient_json: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Append incoming patient records to the four patient tables of ``store``.

    A patient, admission or ICU stay is refused, with its descendants, when
    its key is NULL, already in its table, or repeated within the batch.
    Accepted rows continue each table's ids from its maximum without gaps;
    existing rows are unchanged. Refused rows go to ``rejected_records``.
    Returns (table_name, appended, refused).

    ``t`` may be the store's own tables: then only the new rows are written.
    Tables that the store lacks are copied from ``t``. All tables change
    together, so a stopped append can simply be repeated.
    """
    screened = mutate.screen_patient_records(read_patient_records(patient_json, crosswalk), existing=t)
    first = {table: mutate.max_row_id(t[table]) + 1 for table in mutate.PATIENT_TABLES}
    report = written(mutate.append_report(screened), "report")
    with store.change() as change:
        for table, added in mutate.numbered_accepted(screened, first).items():
            _add(change, table, t[table], added)
        change.append(REJECTS_TABLE, mutate.refused_records(screened))
    return report


def _add(change: Change, table: str, existing: DataFrame, new: DataFrame) -> None:
    """Append ``new`` to a table of the store, which is first copied from ``existing`` if absent."""
    keys = TABLE_KEYS[table]
    if not change.exists(table):
        change.append(table, existing, cluster_by=keys, look_up_by=keys[1:])
    change.append(table, new, cluster_by=keys, look_up_by=keys[1:])


def conform_patient_records(patient_json: DataFrame, crosswalk: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Incoming patient records in the patient document shape, with their ``doc_id``."""
    return nest_records(parse_patient_records(patient_json, crosswalk), dictionary)


def append_incoming_documents(
    store: Store, docs: DataFrame, patient_json: DataFrame, crosswalk: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Add incoming records to the patient collection; a repeated id is rejected, the rest go in.

    A record is a duplicate when its subject id is NULL, is already a
    document's ``_id``, or appeared in a record with a smaller ``doc_id``.
    A collection that the store has already is only added to; else the old
    documents are written first. Returns (doc_id, subject_id, status) per incoming record.
    """
    incoming = conform_patient_records(patient_json, crosswalk, dictionary)
    first_seen = incoming.filter(F.col("_id").isNotNull()).groupBy("_id").agg(F.min("doc_id").alias("_first"))
    existing = docs.select("_id").filter(F.col("_id").isNotNull()).distinct().withColumn("_present", F.lit(True))
    judged = incoming.join(first_seen, "_id", "left").join(existing, "_id", "left")
    duplicate = F.col("_id").isNull() | F.col("_present").isNotNull() | (F.col("doc_id") != F.col("_first"))
    judged = judged.withColumn("status", F.when(duplicate, F.lit("duplicate")).otherwise(F.lit("inserted")))
    judged = written(judged, "judged")
    inserted = judged.filter(F.col("status") == "inserted").select(*docs.columns)
    with store.change() as change:
        if not change.exists(PATIENT_COLLECTION):
            change.append(PATIENT_COLLECTION, docs, cluster_by=["subject_id"])
        change.append(PATIENT_COLLECTION, inserted, cluster_by=["subject_id"])
    return judged.select("doc_id", F.col("_id").alias("subject_id"), "status")


def append_note_rows(store: Store, t: HospitalTables, note_json: DataFrame) -> DataFrame:
    """Append incoming note records as one batch, or refuse the whole batch.

    The batch is refused when any row has a NULL patient or admission id,
    names a patient or admission that does not exist, or has an over-long
    category or description. Ids continue from the table's maximum in
    ``doc_id`` order. ``t`` may be the store's own tables: then only the new
    notes are written. A note table that the store lacks is copied from ``t``.
    Returns the note table as stored.
    """
    added = mutate.accepted_note_batch(t, parse_note_records(note_json))
    with store.change() as change:
        _add(change, "noteevents", t.noteevents, added)
    return store.read("noteevents")


def update_note_text(store: Store, notes: DataFrame, text: str, row_id: int = 2, category: str = "Radiology") -> DataFrame:
    """Rewrite the note table with ``text`` on the notes selected by row id and category."""
    return store.replace("noteevents", mutate.update_note_text(notes, text, row_id, category))


# The fixed example rows that give the ICU-with-code and keyword questions something to find:
# a patient, an admission, an ICU stay, a dotted 401.9 diagnosis and a radiology note.
SEED_ROWS = {
    "patients": {"row_id": 99999, "subject_id": 99999, "gender": "M", "dob": datetime.datetime(1980, 1, 15)},
    "admissions": {
        "row_id": 99999,
        "subject_id": 99999,
        "hadm_id": 199999,
        "admittime": datetime.datetime(2024, 1, 10, 8, 0),
        "dischtime": datetime.datetime(2024, 1, 15, 10, 0),
        "admission_type": "EMERGENCY",
        "admission_location": "EMERGENCY ROOM ADMIT",
        "discharge_location": "HOME",
        "insurance": "Medicare",
        "language": "ENGLISH",
        "religion": "CATHOLIC",
        "marital_status": "MARRIED",
        "ethnicity": "WHITE",
    },
    "icustays": {
        "row_id": 99999,
        "subject_id": 99999,
        "hadm_id": 199999,
        "icustay_id": 299999,
        "dbsource": "both",
        "first_careunit": "MICU",
        "last_careunit": "MICU",
        "first_wardid": 23,
        "last_wardid": 23,
        "intime": datetime.datetime(2024, 1, 10, 9, 0),
        "outtime": datetime.datetime(2024, 1, 12, 9, 0),
        "los": decimal.Decimal("2.0"),
    },
    "diagnoses_icd": {"row_id": 99999, "subject_id": 99999, "hadm_id": 199999, "seq_num": 1, "icd9_code": "401.9"},
    "noteevents": {
        "row_id": 99999,
        "subject_id": 99999,
        "hadm_id": 199999,
        "chartdate": datetime.date(2024, 1, 11),
        "category": "Radiology",
        "description": "CHEST X-RAY",
        "text": "Film taken for chest pain since the morning; lungs clear on both sides.",
    },
}

# The replacement text the example edit writes into radiology note 2.
SEED_NOTE_TEXT = "Repeat film: chest pain has eased, no change since the last one."

_BUSINESS_KEYS = {"patients": "subject_id", "admissions": "hadm_id", "icustays": "icustay_id"}


def _seed_frame(store: Store, table: str) -> DataFrame:
    schema = schemas.TABLE_SCHEMAS[table]
    values = SEED_ROWS[table]
    return store.spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)


def seed_query_rows(store: Store) -> DataFrame:
    """Append the fixed example rows to the tables of ``store``, then edit note 2's text.

    A table's row is refused when its row id or business key is already
    present. Returns (table_name, status) per table.
    """
    with store.change() as change:
        statuses = [(table, _add_seed_row(change, table)) for table in SEED_ROWS]
        edited = mutate.update_note_text(change.read("noteevents"), SEED_NOTE_TEXT)
        change.replace("noteevents", edited)
    return store.spark.createDataFrame(statuses, "table_name string, status string")


def _add_seed_row(change: Change, table: str) -> str:
    row = _seed_frame(change.store, table)
    current = change.read(table)
    keys = ["row_id"] + ([_BUSINESS_KEYS[table]] if table in _BUSINESS_KEYS else [])
    clash = F.lit(False)
    for key in keys:
        clash = clash | F.col(key).isin(row.first()[key])
    present = current.filter(clash).limit(1).count() > 0
    if not present:
        change.append(table, row)
    return "refused" if present else "appended"


def migrate_patients(store: Store, t: HospitalTables) -> DataFrame:
    """Write the patient collection."""
    return write_documents(store, PATIENT_COLLECTION, nest_patients(t))


def migrate_notes(store: Store, t: HospitalTables) -> DataFrame:
    """Write the note collection."""
    return write_documents(store, NOTE_COLLECTION, note_documents(t))


def migrate_documents(store: Store, t: HospitalTables) -> DataFrame:
    """Write the patient and note collections; report documents written per collection."""

    def counted(docs: DataFrame, collection: str) -> DataFrame:
        return docs.agg(F.count(F.lit(1)).alias("documents")).select(F.lit(collection).alias("collection"), "documents")

    patients = counted(migrate_patients(store, t), PATIENT_COLLECTION)
    return patients.unionByName(counted(migrate_notes(store, t), NOTE_COLLECTION))
