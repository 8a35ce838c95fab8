"""Compare Spark results with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = (
    "patients",
    "admissions",
    "icustays",
    "noteevents",
    "d_icd_diagnoses",
    "diagnoses_icd",
    "icd9_crosswalk",
    "patient_json",
    "note_json",
)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _row(row) -> tuple:
    if hasattr(row, "asDict"):
        row = tuple(_row_value(v) for v in row)
    return tuple(_norm(v) for v in row)


def _row_value(v):
    if hasattr(v, "asDict"):
        return {k: _row_value(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_row_value(x) for x in v]
    return v


def _sort_key(row: tuple):
    return tuple((0, "") if v is None else (1, repr(type(v)), v) for v in row)


def spark_rows(df) -> list[tuple]:
    return [_row(r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [_row(r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, sql {len(want)}"
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=_sort_key) == sorted(want, key=_sort_key)
