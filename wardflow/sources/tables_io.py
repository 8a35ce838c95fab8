"""Create, load, clear and extract the typed hospital tables of a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.sources.store import Store
from wardflow.tables import HospitalTables, conform, table_path

# Clearing empties children before parents and keeps the code dictionary.
CLEAR_ORDER = ("diagnoses_icd", "icustays", "noteevents", "admissions", "patients")

# The keys that rows are looked up by: stored tables are sorted by the first one and carry Bloom filters for the others.
TABLE_KEYS = {
    "patients": ("subject_id",),
    "admissions": ("subject_id", "hadm_id"),
    "icustays": ("subject_id", "hadm_id"),
    "diagnoses_icd": ("subject_id", "hadm_id"),
    "noteevents": ("subject_id", "hadm_id"),
    "d_icd_diagnoses": ("icd9_code",),
}


def create_tables(store: Store) -> DataFrame:
    """Drop and recreate the six tables empty; report their declared schema.

    One row per column: table, 1-based position, name, Spark type name and
    declared nullability (file tables do not enforce NOT NULL; the
    constraint check does).
    """
    rows = []
    with store.change() as change:
        for table in schemas.TABLE_SCHEMAS:
            change.create_empty(table, schemas.declared_schema(table))
    for table in schemas.TABLE_SCHEMAS:
        declared, created = schemas.declared_schema(table), store.read(table)
        stored = {f.name: f.dataType.simpleString() for f in created.schema.fields}
        for position, field in enumerate(declared.fields, start=1):
            rows.append((table, position, field.name, stored[field.name], field.nullable))
    return store.spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )


def write_tables(store: Store, t: HospitalTables) -> HospitalTables:
    """Write the six tables into ``store``, laid out for lookups by patient and admission, and return them as stored."""
    with store.change() as change:
        for name, keys in TABLE_KEYS.items():
            change.replace(name, conform(t[name], schemas.TABLE_SCHEMAS[name]), cluster_by=keys, look_up_by=keys[1:])
    return read_store_tables(store)


def link_tables(store: Store, folder: str) -> HospitalTables:
    """Make the six tables of ``folder`` the tables of ``store`` without copying them; later changes leave the files alone."""
    with store.change() as change:
        for name, schema in schemas.TABLE_SCHEMAS.items():
            change.link(name, table_path(folder, name), schema)
    return read_store_tables(store)


def write_jdbc_tables(t: HospitalTables, url: str, properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append the six tables to a relational database, parents first, in JDBC batches.

    Each partition writes over its own connection, so the load runs in
    parallel; the database's constraints still apply to every row.
    """
    order = ("d_icd_diagnoses", "patients", "admissions", "icustays", "diagnoses_icd", "noteevents")
    for name in order:
        conform(t[name], schemas.TABLE_SCHEMAS[name]).write.option("batchsize", batch_size).jdbc(
            url, name, mode="append", properties=properties or {}
        )


def read_store_tables(store: Store) -> HospitalTables:
    """The six tables of ``store``."""
    return HospitalTables(**{name: store.read(name) for name in schemas.TABLE_SCHEMAS})


def clear_tables(store: Store) -> DataFrame:
    """Empty the five record tables, children first, keeping the dictionary; report row counts."""
    with store.change() as change:
        for table in CLEAR_ORDER:
            change.truncate(table)
    counts = None
    for table in schemas.TABLE_SCHEMAS:
        part = store.read(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def read_csv(spark: SparkSession, table: str, path: str, multi_line: bool = True) -> DataFrame:
    """Read a header CSV of ``table`` binding columns by position with the declared schema.

    Quoted values may hold commas, semicolons, backslashes and line breaks;
    a doubled quote is a quote; an empty field is NULL. A value that does
    not parse to its type fails the read. ``multi_line`` allows line breaks
    inside values; it makes each file one task, so large inputs should be
    split into many files.
    """
    return (
        spark.read.schema(schemas.TABLE_SCHEMAS[table])
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def load_csv_tables(store: Store, paths: dict[str, str], multi_line: bool = True) -> DataFrame:
    """Recreate the six tables empty, then load each from its CSV path; report rows loaded."""
    create_tables(store)
    counts = None
    for table in schemas.TABLE_SCHEMAS:
        loaded = store.append(table, read_csv(store.spark, table, paths[table], multi_line))
        part = loaded.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(table).alias("table_name"), "rows_loaded"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Extract a whole table in ``partitions`` parallel ranges of the numeric ``key``.

    The bounds only shape the ranges: rows outside them are still read, by
    the first and last range. The result is conformed to the declared
    schema when ``table`` is one of the hospital tables.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, schemas.TABLE_SCHEMAS[table]) if table in schemas.TABLE_SCHEMAS else df


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str] | None = None):
    """The smallest and largest ``key`` of a database table, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def read_jdbc_tables(
    spark: SparkSession, url: str, partitions: int, properties: dict[str, str] | None = None
) -> HospitalTables:
    """Extract the six hospital tables, each split into ranges of its ``row_id``."""
    frames = {}
    for table in schemas.TABLE_SCHEMAS:
        lo, hi = key_bounds(spark, url, table, "row_id", properties)
        frames[table] = read_jdbc(spark, url, table, "row_id", int(lo or 0), int(hi or 0), partitions, properties)
    return HospitalTables(**frames)
