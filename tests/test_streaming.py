"""Streams: any batching and any restart end with the one-shot result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from builders import tables
from oracle import spark_rows
from wardflow import jobs
from wardflow.operators.nest import note_documents
from wardflow.session import scratch_folder
from wardflow.streaming import notes as notes_stream
from wardflow.tables import read_incoming, read_tables


def _split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` separate parquet files, one folder write per part."""
    bucket = F.pmod(F.col(key), F.lit(parts))
    for i in range(parts):
        df.filter(bucket == i).coalesce(1).write.mode("append").parquet(folder)


def _multiset(df):
    return sorted(spark_rows(df), key=repr)


def test_note_stream_in_batches_with_restart_matches_note_documents(spark, sf01):
    t = read_tables(spark, sf01)
    work = scratch_folder(spark, "test_note_stream")
    source = f"{work}/source"
    half = t.noteevents.filter(F.col("row_id") % 2 == 0)
    _split_into_files(half, source, 3, "row_id")
    target, checkpoint = f"{work}/collection", f"{work}/checkpoint"
    notes_stream.stream_note_documents(spark, source, target, checkpoint, max_files_per_trigger=1)
    # More files arrive, and the stream restarts from its checkpoint.
    _split_into_files(t.noteevents.filter(F.col("row_id") % 2 == 1), source, 2, "row_id")
    result = notes_stream.stream_note_documents(spark, source, target, checkpoint, max_files_per_trigger=1)
    notes_stream.stream_note_documents(spark, source, target, checkpoint)
    assert _multiset(spark.read.parquet(target)) == _multiset(note_documents(t))
    assert result.count() == t.noteevents.count()


def test_note_stream_job_reads_a_single_file_table(spark, sf001):
    assert jobs.stream_note_documents(spark, sf001).count() == read_tables(spark, sf001).noteevents.count()


def test_patient_stream_job(spark, sf001):
    report = jobs.stream_incoming_patients(spark, sf001)
    assert report.count() == 4


def test_question_suite_reports_every_question(spark, sf01):
    rows = {r["question"]: r for r in jobs.run_question_suite(spark, sf01).collect()}
    assert sorted(rows) == list(range(1, 21))
    # Questions whose two forms agree by definition on these tables.
    for n in (1, 4, 5, 9, 10, 11, 12):
        assert rows[n]["only_in_tables"] == 0 and rows[n]["only_in_documents"] == 0, n
    assert rows[1]["table_rows"] == read_tables(spark, sf01).patients.count()
    assert os.environ["TEST_DATA_DIR"]
