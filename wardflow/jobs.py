"""Runnable jobs: each reads the hospital tables of one folder and answers one question.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``, and returns a DataFrame. Parameters keep
the report's defaults; call the functions of :mod:`wardflow.plans` directly
to pass others. Document questions and migration checks run over the
patient and note collections, migrated from the folder's tables once per
process; jobs that write use a new store under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.operators import flatten, nest, unnest, validate
from wardflow.plans import doc_questions as dq
from wardflow.plans import comorbidity, enforce, ingest, note_search, record_store, suite, timelines
from wardflow.plans import questions as q
from wardflow.session import scratch_folder
from wardflow.sources import documents, tables_io
from wardflow.sources.store import Store, file_changes, new_store
from wardflow.streaming import notes as notes_stream
from wardflow.streaming import patients as patients_stream
from wardflow.tables import read_crosswalk, read_incoming, read_tables, table_path


# Collections already migrated in this process: source signature -> store folder.
_COLLECTIONS: dict[tuple, str] = {}

# The tables that each collection is made from, and what makes it.
_MIGRATIONS = {
    documents.PATIENT_COLLECTION: (
        ("patients", "admissions", "icustays", "diagnoses_icd", "d_icd_diagnoses"), ingest.migrate_patients
    ),
    documents.NOTE_COLLECTION: (("noteevents",), ingest.migrate_notes),
}


def _collection(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A collection of ``folder``'s tables, migrated once per process.

    Document questions run over the stored collections, as they would after a
    migration: later questions read only the nested fields they use. Changed
    table files give a new migration.
    """
    tables, migrate = _MIGRATIONS[name]
    files = tuple(file_changes(spark, table_path(folder, table)) for table in tables)
    key = (spark.sparkContext.applicationId, folder, name, files)
    if key not in _COLLECTIONS:
        store = new_store(spark, "collections")
        migrate(store, read_tables(spark, folder))
        _COLLECTIONS[key] = store.folder
    return Store(spark, _COLLECTIONS[key]).read(name)


def document_collections(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The patient and note collections of ``folder``'s tables."""
    return _docs(spark, folder), _notes(spark, folder)


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return _collection(spark, folder, documents.PATIENT_COLLECTION)


def _notes(spark: SparkSession, folder: str) -> DataFrame:
    return _collection(spark, folder, documents.NOTE_COLLECTION)


# Questions over the tables.


def patient_count(spark: SparkSession, folder: str) -> DataFrame:
    return q.patient_count(read_tables(spark, folder))


def patient_roster(spark: SparkSession, folder: str) -> DataFrame:
    return q.patient_roster(read_tables(spark, folder))


def admission_history(spark: SparkSession, folder: str) -> DataFrame:
    return q.admission_history(read_tables(spark, folder))


def admissions_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return q.admissions_per_patient(read_tables(spark, folder))


def discharged_to(spark: SparkSession, folder: str) -> DataFrame:
    return q.discharged_to(read_tables(spark, folder))


def insured_by(spark: SparkSession, folder: str) -> DataFrame:
    return q.insured_by(read_tables(spark, folder))


def icu_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return q.icu_transfers(read_tables(spark, folder))


def repeat_icu_patients(spark: SparkSession, folder: str) -> DataFrame:
    return q.repeat_icu_patients(read_tables(spark, folder))


def stays_in_unit(spark: SparkSession, folder: str) -> DataFrame:
    return q.stays_in_unit(read_tables(spark, folder))


def admission_notes(spark: SparkSession, folder: str) -> DataFrame:
    return q.admission_notes(read_tables(spark, folder))


def sample_notes(spark: SparkSession, folder: str) -> DataFrame:
    return q.sample_notes(read_tables(spark, folder))


def notes_per_admission(spark: SparkSession, folder: str) -> DataFrame:
    return q.notes_per_admission(read_tables(spark, folder))


def patient_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return q.patient_diagnoses(read_tables(spark, folder))


def top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return q.top_diagnoses(read_tables(spark, folder))


def icu_admissions_with(spark: SparkSession, folder: str) -> DataFrame:
    return q.icu_admissions_with(read_tables(spark, folder))


def never_in_icu(spark: SparkSession, folder: str) -> DataFrame:
    return q.never_in_icu(read_tables(spark, folder))


def admissions_with_note(spark: SparkSession, folder: str) -> DataFrame:
    return q.admissions_with_note(read_tables(spark, folder))


def patients_with_keyword(spark: SparkSession, folder: str) -> DataFrame:
    return q.patients_with_keyword(read_tables(spark, folder))


def valid_discharge_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return q.valid_discharge_summaries(read_tables(spark, folder))


def admissions_with_any_note(spark: SparkSession, folder: str) -> DataFrame:
    return q.admissions_with_any_note(read_tables(spark, folder))


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    return q.patient_summary(read_tables(spark, folder))


def patient_summary_all(spark: SparkSession, folder: str) -> DataFrame:
    return q.patient_summary_all(read_tables(spark, folder))


def readmissions(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.readmissions(read_tables(spark, folder))


def patient_journey(spark: SparkSession, folder: str) -> DataFrame:
    """Write every patient's timeline, laid out for lookups, and return all of them."""
    return timelines.store_timelines(new_store(spark, "timelines"), read_tables(spark, folder))


def comorbid_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return comorbidity.comorbid_diagnoses(read_tables(spark, folder))


def search_notes(spark: SparkSession, folder: str) -> DataFrame:
    return note_search.search_notes(read_tables(spark, folder).noteevents)


# Questions over the documents.


def doc_patient_roster(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_patient_roster(_docs(spark, folder))


def doc_admission_history(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_admission_history(_docs(spark, folder))


def doc_admissions_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_admissions_per_patient(_docs(spark, folder))


def doc_discharged_to(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_discharged_to(_docs(spark, folder))


def doc_insured_by(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_insured_by(_docs(spark, folder))


def doc_icu_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_icu_transfers(_docs(spark, folder))


def doc_repeat_icu_patients(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_repeat_icu_patients(_docs(spark, folder))


def doc_stays_in_unit(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_stays_in_unit(_docs(spark, folder))


def doc_admission_notes(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_admission_notes(_notes(spark, folder))


def doc_sample_notes(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_sample_notes(_notes(spark, folder))


def doc_notes_per_admission(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_notes_per_admission(_notes(spark, folder))


def doc_patient_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_patient_diagnoses(_docs(spark, folder))


def doc_top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_top_diagnoses(_docs(spark, folder))


def doc_icu_admissions_with(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_icu_admissions_with(_docs(spark, folder))


def doc_never_in_icu(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_never_in_icu(_docs(spark, folder))


def doc_admissions_with_note(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_admissions_with_note(_docs(spark, folder), _notes(spark, folder))


def doc_patients_with_keyword(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_patients_with_keyword(_docs(spark, folder), _notes(spark, folder))


def doc_valid_discharge_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_valid_discharge_summaries(_docs(spark, folder), _notes(spark, folder))


def doc_admissions_with_any_note(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_admissions_with_any_note(_notes(spark, folder))


def doc_patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_patient_summary(_docs(spark, folder))


def doc_patient_summary_all(spark: SparkSession, folder: str) -> DataFrame:
    return dq.doc_patient_summary_all(_docs(spark, folder))


# Reshaping.


def note_documents(spark: SparkSession, folder: str) -> DataFrame:
    return nest.note_documents(read_tables(spark, folder))


def unnest_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return unnest.unnest_admissions(_docs(spark, folder))


def unnest_icustays(spark: SparkSession, folder: str) -> DataFrame:
    return unnest.unnest_icustays(_docs(spark, folder))


def unnest_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return unnest.unnest_diagnoses(_docs(spark, folder))


# Validation and profiles.


def _incoming(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_incoming(spark, folder, name)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    return validate.reconcile_counts(read_tables(spark, folder), *document_collections(spark, folder))


def reconcile_nesting(spark: SparkSession, folder: str) -> DataFrame:
    return validate.reconcile_nesting(read_tables(spark, folder), _docs(spark, folder))


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_required_fields(_incoming(spark, folder, "patient_json"), _incoming(spark, folder, "note_json"))


def reconcile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return validate.reconcile_nulls(read_tables(spark, folder), *document_collections(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_foreign_keys(read_tables(spark, folder))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_constraints(read_tables(spark, folder))


def sample_patients(spark: SparkSession, folder: str) -> DataFrame:
    return validate.sample_patients(read_tables(spark, folder))


def sample_patients_fraction(spark: SparkSession, folder: str) -> DataFrame:
    return validate.sample_patients_fraction(read_tables(spark, folder))


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return enforce.enforce_constraints(new_store(spark, "enforced"), read_tables(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return validate.row_counts(read_tables(spark, folder), *document_collections(spark, folder))


def document_shape(spark: SparkSession, folder: str) -> DataFrame:
    return validate.document_shape(_incoming(spark, folder, "patient_json"))


def embedding_profile(spark: SparkSession, folder: str) -> DataFrame:
    return validate.embedding_profile(_docs(spark, folder))


def compare_results(spark: SparkSession, folder: str) -> DataFrame:
    """The ICU-transfer question in both forms, compared as multisets."""
    return validate.compare_results(q.icu_transfers(read_tables(spark, folder)), dq.doc_icu_transfers(_docs(spark, folder)))


def validate_migration(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_migration(
        read_tables(spark, folder),
        *document_collections(spark, folder),
        _incoming(spark, folder, "patient_json"),
        _incoming(spark, folder, "note_json"),
    )


# Incoming records.


def normalize_icd9_codes(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.normalize_icd9_codes(_incoming(spark, folder, "patient_json"), read_crosswalk(spark, folder))


def flatten_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    """The diagnoses table of the flattened patient records (the other three are built alike)."""
    return flatten.flatten_patients(_incoming(spark, folder, "patient_json"), read_crosswalk(spark, folder)).diagnoses_icd


def flatten_note_records(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_notes(_incoming(spark, folder, "note_json"))


# Stores: creating, loading, migrating, appending and clearing.


def _linked_store(spark: SparkSession, folder: str, purpose: str) -> Store:
    """A new store whose tables are those of ``folder``, without copying them."""
    store = new_store(spark, purpose)
    tables_io.link_tables(store, folder)
    return store


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate the six tables empty in a store that holds the folder's tables."""
    return tables_io.create_tables(_linked_store(spark, folder, "create_tables"))


def clear_tables(spark: SparkSession, folder: str) -> DataFrame:
    return tables_io.clear_tables(_linked_store(spark, folder, "clear_tables"))


def migrate_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.migrate_documents(new_store(spark, "documents"), read_tables(spark, folder))


def clear_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Drop both collections twice from a store that holds those of the folder's tables."""
    store = new_store(spark, "documents")
    for name, docs in zip((documents.PATIENT_COLLECTION, documents.NOTE_COLLECTION), document_collections(spark, folder)):
        store.append(name, docs)
    documents.clear_documents(store)
    return documents.clear_documents(store)


def export_documents_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write export-style patient documents and note documents as JSON Lines; read them back."""
    t = read_tables(spark, folder)
    target = scratch_folder(spark, "export")
    kinds = {"patient": nest.nest_patients_export(t), "note": nest.note_documents(t)}
    result = None
    for kind, docs in kinds.items():
        path = f"{target}/{kind}"
        documents.write_json_lines(documents.json_documents(docs), path)
        back = spark.read.text(path).select(
            F.lit(kind).alias("kind"),
            F.get_json_object("value", "$.subject_id").cast("bigint").alias("subject_id"),
            F.col("value").alias("document"),
        )
        result = back if result is None else result.unionByName(back)
    return result


def load_json_records(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.load_json_records(
        new_store(spark, "load"),
        _incoming(spark, folder, "patient_json"),
        _incoming(spark, folder, "note_json"),
        read_crosswalk(spark, folder),
    )


def append_incoming_patients(spark: SparkSession, folder: str) -> DataFrame:
    store = _linked_store(spark, folder, "append")
    return ingest.append_incoming_patients(
        store,
        tables_io.read_store_tables(store),
        _incoming(spark, folder, "patient_json"),
        read_crosswalk(spark, folder),
    )


def grow_record_store(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the folder's tables and documents in one store and add the incoming records in several deliveries.

    Each delivery opens the store anew by its folder, as a new process would.
    """
    target = scratch_folder(spark, "record_store")
    record_store.create_record_store(spark, target, read_tables(spark, folder))
    patients, notes = (_incoming(spark, folder, name) for name in ("patient_json", "note_json"))
    middle = patients.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    for name, part in (("patients 1", F.col("doc_id") <= middle), ("patients 2", F.col("doc_id") > middle)):
        record_store.deliver_patients(Store(spark, target), name, patients.filter(part), read_crosswalk(spark, folder))
    record_store.deliver_notes(Store(spark, target), "notes", notes)
    return record_store.document_sizes(Store(spark, target))


def append_incoming_documents(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return ingest.append_incoming_documents(
        new_store(spark, "documents"),
        nest.nest_patients(t),
        _incoming(spark, folder, "patient_json"),
        read_crosswalk(spark, folder),
        t.d_icd_diagnoses,
    )


def append_note_rows(spark: SparkSession, folder: str) -> DataFrame:
    store = _linked_store(spark, folder, "append")
    return ingest.append_note_rows(store, tables_io.read_store_tables(store), _incoming(spark, folder, "note_json"))


def update_note_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the note table with the example edit applied to radiology note 2."""
    notes = read_tables(spark, folder).noteevents
    return ingest.update_note_text(new_store(spark, "update"), notes, ingest.SEED_NOTE_TEXT)


def seed_query_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.seed_query_rows(_linked_store(spark, folder, "seed"))


# Both forms side by side, and streams.


def run_question_suite(spark: SparkSession, folder: str) -> DataFrame:
    return suite.run_question_suite(read_tables(spark, folder))


def stream_note_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's note table into a new note collection."""
    target = scratch_folder(spark, "note_documents")
    return notes_stream.stream_note_documents(
        spark, table_path(folder, "noteevents"), f"{target}/collection", f"{target}/checkpoint"
    )


def stream_incoming_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's incoming patient records onto its tables."""
    store = new_store(spark, "stream")
    return patients_stream.stream_incoming_patients(
        spark,
        table_path(folder, "patient_json"),
        store,
        read_tables(spark, folder),
        read_crosswalk(spark, folder),
        scratch_folder(spark, "stream_checkpoint"),
    )
