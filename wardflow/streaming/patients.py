"""Append incoming patient records to the tables as they arrive in a stream.

A record can only be judged against every record that ever arrives: a key
repeated by a later record refuses both copies, and with them their
descendants. The stream therefore keeps, in its store:

- the staged raw records and an index of the keys their elements carry;
- the appended rows of each table, in one part for each batch that wrote them
  and tagged with the record (``doc_id``) they came from;
- per record, the versions (batches) that judged it, and its row counts.

A batch stages its records, finds every staged record sharing a key with
them, and judges just those records again, counting key copies over all
staged records. Their rows are written as a new version in the batch's own
part, so the work per batch follows the records it touches, not the length
of the stream. Readers keep each record's latest version. All that a batch
writes is published together, and a replayed batch replaces its own parts,
so restarts, also in a new process, lose nothing and add nothing twice.
Row ids are unique and continue past every id written before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.functions.rowids import with_dense_ids
from wardflow.operators import mutate
from wardflow.operators.flatten import IncomingPatients, parse_patient_records
from wardflow.sources.store import Change, Store
from wardflow.streaming import stream_path
from wardflow.tables import HospitalTables

STAGED = "incoming_records"
KEYS = "record_keys"
VERSIONS = "record_versions"
COUNTS = "record_counts"
MARKS = "id_marks"

# Key column of each keyed level, and the order columns that identify an element in a record.
_KEYED = {
    "patients": ("subject_id", ["doc_id"]),
    "admissions": ("hadm_id", ["doc_id", "adm_pos"]),
    "icustays": ("icustay_id", ["doc_id", "adm_pos", "child_pos"]),
}
_ORDER = {
    "patients": ["doc_id"],
    "admissions": ["doc_id", "adm_pos"],
    "icustays": ["doc_id", "adm_pos", "child_pos"],
    "diagnoses_icd": ["doc_id", "adm_pos", "child_pos"],
}


def appended_table(table: str) -> str:
    return f"appended_{table}"


def _element_keys(incoming: IncomingPatients) -> DataFrame:
    """(key_name, key, doc_id, element) for every keyed element carrying a key."""
    parts = []
    for table, (key, order) in _KEYED.items():
        rows = getattr(incoming, table).filter(F.col(key).isNotNull())
        element = F.concat_ws(":", *[F.col(c).cast("string") for c in order])
        parts.append(rows.select(F.lit(key).alias("key_name"), F.col(key).alias("key"), "doc_id", element.alias("element")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _latest(store: Store) -> DataFrame:
    return store.read(VERSIONS).groupBy("doc_id").agg(F.max("version").alias("version"))


def _first_ids(change: Change, base: HospitalTables, version: int) -> dict[str, int]:
    """The next row id of each table for ``version``, from the high-water marks.

    The base tables' maxima are recorded once (as version -1) and each batch
    records the largest id it wrote, so no batch scans the growing tables.
    """
    if not change.exists(MARKS):
        rows = [(table, mutate.max_row_id(base[table]), -1) for table in mutate.PATIENT_TABLES]
        change.put(MARKS, "-1", change.store.spark.createDataFrame(rows, "table_name string, max_id bigint, version int"))
    before = change.read(MARKS).filter(F.col("version") < version).groupBy("table_name").agg(F.max("max_id"))
    return {r[0]: int(r[1]) + 1 for r in before.collect()}


def apply_batch(store: Store, base: HospitalTables, crosswalk: DataFrame, batch: DataFrame, version: int) -> None:
    """Stage a batch of records and judge again every record sharing a key with it, in one change of the store.

    Everything is written as parts named by the batch, so applying a batch again replaces what it wrote before.
    """
    with store.change() as change:
        _apply(change, base, crosswalk, batch.select("doc_id", "body").dropDuplicates(["doc_id"]), version)


def _apply(change: Change, base: HospitalTables, crosswalk: DataFrame, records: DataFrame, version: int) -> None:
    part = str(version)
    if change.exists(STAGED):  # a record delivered again in a later batch counts once
        earlier = change.read(STAGED).filter(F.col("batch_id") < version).select("doc_id")
        records = records.join(earlier, "doc_id", "left_anti")
    change.put(STAGED, part, records.withColumn("batch_id", F.lit(version)))
    staged = change.read(STAGED)
    records = staged.filter(F.col("batch_id") == version).select("doc_id", "body")
    if records.isEmpty():
        return
    change.put(KEYS, part, _element_keys(parse_patient_records(records, crosswalk)))

    all_keys = change.read(KEYS)
    new_ids = records.select("doc_id")
    touched = all_keys.join(new_ids, "doc_id", "left_semi").select("key_name", "key").distinct()
    affected_ids = (
        all_keys.join(touched, ["key_name", "key"], "left_semi").select("doc_id").unionByName(new_ids).distinct()
    )
    incoming = parse_patient_records(staged.select("doc_id", "body").join(affected_ids, "doc_id", "left_semi"), crosswalk)

    relevant = all_keys.join(
        all_keys.join(affected_ids, "doc_id", "left_semi").select("key_name", "key").distinct(),
        ["key_name", "key"],
        "left_semi",
    )
    copies = {
        key: relevant.filter(F.col("key_name") == key)
        .groupBy(F.col("key").alias(key))
        .agg(F.count(F.lit(1)).alias("_copies"))
        for key, _ in _KEYED.values()
    }
    screened = mutate.screen_patient_records(incoming, existing=base, copies=copies)

    first_ids = _first_ids(change, base, version)
    marks = []
    for table in mutate.PATIENT_TABLES:
        first = first_ids[table]
        numbered = with_dense_ids(screened.accepted(table), _ORDER[table], first_id=first)
        columns = [f.name for f in schemas.TABLE_SCHEMAS[table].fields]
        rows = numbered.select(
            *[F.col(c).cast(schemas.TABLE_SCHEMAS[table][c].dataType) for c in columns],
            "doc_id",
            F.lit(version).alias("version"),
        )
        change.put(appended_table(table), part, rows)
        written = change.read(appended_table(table)).filter(F.col("version") == version).agg(F.max("row_id")).first()[0]
        marks.append((table, int(written) if written is not None else first - 1))
    marks = change.store.spark.createDataFrame(marks, "table_name string, max_id bigint")
    change.put(MARKS, part, marks.withColumn("version", F.lit(version)))
    counts = None
    for table in mutate.PATIENT_TABLES:
        judged = getattr(screened, table).groupBy("doc_id").agg(
            F.count_if(F.col("reason").isNull()).cast("bigint").alias("appended"),
            F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("refused"),
        ).select(F.lit(table).alias("table_name"), "doc_id", "appended", "refused")
        counts = judged if counts is None else counts.unionByName(judged)
    change.put(COUNTS, part, counts.withColumn("version", F.lit(version)))
    change.put(VERSIONS, part, affected_ids.withColumn("version", F.lit(version)))


def report(store: Store) -> DataFrame:
    """(table_name, appended, refused) over every record's latest version."""
    zero = store.spark.createDataFrame(
        [(t, 0, 0) for t in mutate.PATIENT_TABLES], "table_name string, appended bigint, refused bigint"
    )
    if not store.exists(VERSIONS):
        return zero
    current = store.read(COUNTS).join(_latest(store), ["doc_id", "version"], "left_semi")
    return (
        current.select("table_name", "appended", "refused")
        .unionByName(zero)
        .groupBy("table_name")
        .agg(F.sum("appended").cast("bigint").alias("appended"), F.sum("refused").cast("bigint").alias("refused"))
    )


def stream_incoming_patients(
    spark: SparkSession,
    source: str,
    store: Store,
    base: HospitalTables,
    crosswalk: DataFrame,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every record available under ``source``; returns (table_name, appended, refused)."""
    reader = spark.readStream.schema(schemas.INCOMING_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(stream_path(source))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(Store(batch.sparkSession, store.folder), base, crosswalk, batch, batch_id)

    query = records.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    return report(store)


def grown_tables(store: Store, base: HospitalTables) -> dict[str, DataFrame]:
    """The four patient tables: base rows followed by the current appended ones."""
    out = {}
    for table in mutate.PATIENT_TABLES:
        columns = base[table].columns
        if store.exists(appended_table(table)) and store.exists(VERSIONS):
            current = store.read(appended_table(table)).join(_latest(store), ["doc_id", "version"], "left_semi")
            out[table] = base[table].unionByName(current.select(*columns))
        else:
            out[table] = base[table]
    return out
