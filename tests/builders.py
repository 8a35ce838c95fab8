"""Build small hospital tables from Python rows for edge-case tests.

Rows are dicts; columns not given are NULL, and ``row_id`` defaults to the
row's position. All rows built here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardflow import schemas
from wardflow.tables import HospitalTables

DICTIONARY = [
    {"icd9_code": "401.9", "short_title": "Hypertension NOS", "long_title": "Unspecified essential hypertension"},
    {"icd9_code": "4019", "short_title": "Hypertension NOS", "long_title": "Unspecified essential hypertension"},
    {"icd9_code": "25000", "short_title": "DMII wo cmp", "long_title": "Diabetes mellitus without complication"},
    {"icd9_code": "4280", "short_title": "CHF NOS", "long_title": "Congestive heart failure, unspecified"},
]


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema = schemas.TABLE_SCHEMAS[table]
    data = []
    for i, row in enumerate(rows, start=1):
        values = {"row_id": i, **row}
        data.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, dictionary: list[dict] | None = None, **rows: list[dict]) -> HospitalTables:
    frames = {name: frame(spark, name, rows.get(name, [])) for name in schemas.TABLE_SCHEMAS}
    frames["d_icd_diagnoses"] = frame(spark, "d_icd_diagnoses", DICTIONARY if dictionary is None else dictionary)
    return HospitalTables(**frames)
