"""Keep the note document collection filled from the note table read as a stream.

New note files are picked up in batches and written as note documents by
the file sink, whose commit log makes every batch land exactly once: a
restart with the same checkpoint skips committed batches and reruns the
unfinished one, so no note is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas
from wardflow.streaming import stream_path


def stream_note_documents(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Process every note available under ``source`` into the collection at ``target``.

    Runs until the available input is consumed (``availableNow``) and
    returns the collection as committed.
    """
    reader = spark.readStream.schema(schemas.NOTEEVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    notes = reader.parquet(stream_path(source))
    documents = notes.select([f.name for f in schemas.NOTE_DOCUMENT.fields])
    query = (
        documents.writeStream.format(fmt)
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.format(fmt).load(target)
