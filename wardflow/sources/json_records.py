"""Read incoming JSON records from the envelopes they arrive in, keeping record order.

Records arrive as JSON Lines (one record per line), as one JSON array, as
an array holding one ``{"jsonb_agg": [...]}`` object per export, or as one
object whose values are the records. Each record comes back as its raw
JSON text (``body``) with a dense ``doc_id`` in file then record order, so
the flatteners can still tell absent keys from nulls. Malformed input
fails the read.

JSON Lines is the format for scale: files split into many tasks. The other
envelopes are single JSON values, so each file is parsed by one task;
convert them once to JSON Lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.jsonkeys import FAILFAST
from wardflow.functions.rowids import with_dense_ids
from wardflow.operators.flatten import flatten_notes

ENVELOPES = ("array", "wrapped", "object", "lines")


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_file"), F.col("value")
    )


def read_records(spark: SparkSession, path: str, envelope: str = "lines") -> DataFrame:
    """``(doc_id, body)`` per record found under ``path`` in the given envelope."""
    if envelope == "lines":
        lines = spark.read.text(path).select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_outer"),
            F.monotonically_increasing_id().alias("_inner"),
            F.col("value").alias("body"),
        )
        records = lines.filter(F.trim("body") != "")
        check = F.json_object_keys("body")
        records = records.withColumn(
            "body", F.when(check.isNull(), F.raise_error(F.lit("malformed JSON line"))).otherwise(F.col("body"))
        )
    elif envelope == "array":
        parsed = _whole_files(spark, path).select("_file", F.from_json("value", "array<string>", FAILFAST).alias("a"))
        records = parsed.select("_file", F.lit(0).alias("_outer"), F.posexplode("a").alias("_inner", "body"))
    elif envelope == "wrapped":
        parsed = _whole_files(spark, path).select(
            "_file", F.from_json("value", "array<struct<jsonb_agg: array<string>>>", FAILFAST).alias("a")
        )
        wrappers = parsed.select("_file", F.posexplode("a").alias("_outer", "w"))
        records = wrappers.select("_file", "_outer", F.posexplode("w.jsonb_agg").alias("_inner", "body"))
    elif envelope == "object":
        parsed = _whole_files(spark, path).select(
            "_file", F.from_json("value", "map<string, string>", FAILFAST).alias("m")
        )
        records = parsed.select("_file", F.lit(0).alias("_outer"), F.posexplode("m").alias("_inner", "_key", "body"))
    else:
        raise ValueError(f"unknown envelope {envelope!r}; expected one of {ENVELOPES}")
    numbered = with_dense_ids(records.select("_file", "_outer", "_inner", "body"), ["_file", "_outer", "_inner"], "doc_id")
    return numbered.select("doc_id", "body")


def read_note_records(spark: SparkSession, path: str, envelope: str = "lines") -> DataFrame:
    """Typed note rows from note records in any envelope, ids in record order."""
    return flatten_notes(read_records(spark, path, envelope))
