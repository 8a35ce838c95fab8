"""The bundle of hospital tables every question and job works on.

Tables are read from one folder holding ``<name>.parquet`` (a file or a
directory of part files) and conformed to the declared schemas, so a later
plan never depends on what a file happened to store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow import schemas


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types.

    Columns absent from ``df`` become typed NULLs; extra columns are dropped.
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table from ``folder`` with its declared schema.

    Declaring the schema spares the footer reads of schema inference; the
    conforming projection keeps column order and types fixed.
    """
    schema = schema or schemas.TABLE_SCHEMAS[name]
    return conform(spark.read.schema(schema).parquet(table_path(folder, name)), schema)


class HospitalTables:
    """The six typed hospital tables.

    Tables may be given as DataFrames or loaded on first use through
    ``loader``, so a question that touches two tables never opens the
    other four.
    """

    __slots__ = ("_frames", "_loader")

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame) -> None:
        unknown = set(frames) - set(schemas.TABLE_SCHEMAS)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        if loader is None and set(frames) != set(schemas.TABLE_SCHEMAS):
            raise TypeError("all six tables are required without a loader")
        object.__setattr__(self, "_frames", dict(frames))
        object.__setattr__(self, "_loader", loader)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLE_SCHEMAS:
            raise AttributeError(name)
        frames = object.__getattribute__(self, "_frames")
        if name not in frames:
            frames[name] = object.__getattribute__(self, "_loader")(name)
        return frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> HospitalTables:
        """A bundle with some tables swapped; the others load as before."""
        return HospitalTables(self._loader, **{**self._frames, **tables})

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        for name in schemas.TABLE_SCHEMAS:
            yield name, getattr(self, name)


def read_tables(spark: SparkSession, folder: str) -> HospitalTables:
    """The six hospital tables of ``folder``, each opened when first used."""
    return HospitalTables(lambda name: read_table(spark, folder, name))


def read_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw-code to dictionary-code crosswalk of ``folder``."""
    return read_table(spark, folder, "icd9_crosswalk", schemas.ICD9_CROSSWALK)


def read_incoming(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read incoming JSON records (``doc_id``, ``body``), e.g. patient_json or note_json."""
    return read_table(spark, folder, name, schemas.INCOMING_RECORDS)
