"""One lasting store of hospital tables and their documents, to which records are delivered as they come in.

Every delivery is one change of the store: the grown tables, the documents of the new patients, the refused records and the name of
the delivery are published together. A delivery that was stopped has changed nothing and can be repeated; one that went through
is known by its name and isn't applied again. Each can be made by a new process that knows no more than the store's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.functions.rowids import with_dense_ids
from wardflow.operators import mutate
from wardflow.operators.flatten import parse_note_records, read_patient_records
from wardflow.operators.nest import nest_patients, note_documents
from wardflow.plans.ingest import REJECTS_TABLE
from wardflow.session import written
from wardflow.sources.store import Change, Store
from wardflow.sources.tables_io import TABLE_KEYS
from wardflow.tables import HospitalTables, conform

PATIENT_DOCUMENTS = "patient_documents"
NOTE_DOCUMENTS = "note_documents"


def _tables(change: Change) -> HospitalTables:
    return HospitalTables(change.read)


def _add(change: Change, table: str, rows: DataFrame, keys: tuple[str, ...] = ()) -> None:
    keys = keys or TABLE_KEYS[table]
    change.append(table, rows, cluster_by=keys, look_up_by=keys[1:])


def create_record_store(spark: SparkSession, folder: str, t: HospitalTables) -> Store:
    """Make a store in ``folder`` that holds the six tables and their patient and note documents.

    Tables and note documents are laid out for lookups by patient and by admission. If the folder holds such a
    store already, it is returned as it is.
    """
    store = Store(spark, folder)
    if not store.done("create"):
        with store.change("create") as change:
            for table, schema in schemas.TABLE_SCHEMAS.items():
                _add(change, table, conform(t[table], schema))
            stored = _tables(change)
            _add(change, PATIENT_DOCUMENTS, nest_patients(stored), ("subject_id",))
            _add(change, NOTE_DOCUMENTS, note_documents(stored), ("subject_id", "hadm_id"))
    return store


def deliver_patients(store: Store, name: str, patient_json: DataFrame, crosswalk: DataFrame) -> None:
    """Add the incoming patient records of the delivery ``name``.

    Records count in ``doc_id`` order, their elements in array order. A patient, admission or ICU stay is refused, with everything
    beneath it, if its key is missing or already stored; so the first of several with one key goes in, whether they
    come in one delivery or in several. Row ids continue from each table's maximum. Stored rows and documents stay as they are.
    """
    if store.done(name):
        return
    with store.change(name) as change:
        t = _tables(change)
        screened = mutate.screen_in_order(read_patient_records(patient_json, crosswalk), t)
        first = {table: mutate.max_row_id(t[table]) + 1 for table in mutate.PATIENT_TABLES}
        for table, added in mutate.numbered_accepted(screened, first).items():
            _add(change, table, added)
        change.append(REJECTS_TABLE, mutate.refused_records(screened))
        new = screened.accepted("patients").select("subject_id")
        _add(change, PATIENT_DOCUMENTS, nest_patients(tables_of(_tables(change), new)), ("subject_id",))


def tables_of(t: HospitalTables, subjects: DataFrame) -> HospitalTables:
    """What the documents of some patients are made from: their own rows, and stays and diagnoses by admission."""
    admissions = t.admissions.join(subjects, "subject_id", "left_semi")
    stays = admissions.select("hadm_id")
    return t.replace(
        patients=t.patients.join(subjects, "subject_id", "left_semi"),
        admissions=admissions,
        icustays=t.icustays.join(stays, "hadm_id", "left_semi"),
        diagnoses_icd=t.diagnoses_icd.join(stays, "hadm_id", "left_semi"),
    )


def deliver_notes(store: Store, name: str, note_json: DataFrame) -> None:
    """Add the incoming note records of the delivery ``name``.

    A note is refused unless the store holds its patient and its admission. Row ids continue in ``doc_id`` order.
    """
    if store.done(name):
        return
    with store.change(name) as change:
        t = _tables(change)
        notes = mutate.screen_notes(parse_note_records(note_json), t.patients, t.admissions)
        missing = F.when(F.col("hadm_id").isNull(), F.lit(mutate.PARENT_MISSING))
        notes = written(notes.withColumn("reason", F.coalesce("reason", missing)), "notes")
        accepted = notes.filter(F.col("reason").isNull()).drop("reason")
        numbered = with_dense_ids(accepted, ["doc_id"], first_id=mutate.max_row_id(t.noteevents) + 1)
        _add(change, "noteevents", conform(numbered, schemas.NOTEEVENTS))
        refused = notes.filter(F.col("reason").isNotNull())
        change.append(
            REJECTS_TABLE, refused.select(F.lit("noteevents").alias("table_name"), "doc_id", F.col("subject_id").alias("key"), "reason")
        )
        docs = accepted.select([f.name for f in schemas.NOTE_DOCUMENT.fields])
        _add(change, NOTE_DOCUMENTS, conform(docs, schemas.NOTE_DOCUMENT), ("subject_id", "hadm_id"))


def document_sizes(store: Store) -> DataFrame:
    """What each patient document holds: ``subject_id`` and its numbers of admissions, ICU stays, diagnoses and note documents."""
    admissions = F.col("admissions")

    def total(children: str) -> F.Column:
        return F.aggregate(admissions[children], F.lit(0), lambda n, c: n + F.size(c)).cast("bigint").alias(children)

    patients = store.read(PATIENT_DOCUMENTS).select(
        "subject_id",
        F.size(admissions).cast("bigint").alias("admissions"),
        total("icustays"),
        total("diagnoses_icd").alias("diagnoses"),
    )
    notes = store.read(NOTE_DOCUMENTS).groupBy("subject_id").agg(F.count("*").alias("notes"))
    return patients.join(notes, "subject_id", "left").fillna(0, ["notes"])
