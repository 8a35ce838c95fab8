"""Split the tables into clean ones that keep every declared rule, and refused rows with the rules they break."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.session import written
from wardflow.sources.store import Store
from wardflow.sources.tables_io import TABLE_KEYS
from wardflow.tables import HospitalTables, conform

# Parents before children: a row may only point to rows that were found clean.
_ORDER = ("patients", "d_icd_diagnoses", "admissions", "icustays", "diagnoses_icd", "noteevents")


def refused_table(table: str) -> str:
    return f"refused_{table}"


def _own_rules(table: str) -> dict[str, Column]:
    """Rules that a row can break by itself."""
    lengths = {f.name: schemas.text_length_limit(f.name) for f in schemas.TABLE_SCHEMAS[table].fields if f.dataType == schemas.TEXT}
    missing = [F.col(c).isNull() for c in schemas.REQUIRED_COLUMNS[table]]
    long = [F.coalesce(F.char_length(c) > limit, F.lit(False)) for c, limit in lengths.items() if limit is not None]
    return {"not_null": F.exists(F.array(*missing), lambda x: x), "length": F.exists(F.array(F.lit(False), *long), lambda x: x)}


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equal keys, NULL equal to NULL; ``right`` calls its keys ``_<key>``."""
    return reduce(and_, [left[key].eqNullSafe(right[f"_{key}"]) for key in keys])


def _distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """The distinct rows of a table. Equal rows share their ``row_id``, so only rows that share it are compared."""
    rows = conform(df, schemas.TABLE_SCHEMAS[table])
    shared = written(rows.groupBy("row_id").count().filter("count > 1").select(F.col("row_id").alias("_row_id")), "shared_ids")
    same = _same(rows, shared, ["row_id"])
    return rows.join(shared, same, "left_anti").unionByName(rows.join(shared, same, "left_semi").distinct())


def _broken_keys(rows: DataFrame, table: str, clean: dict[str, DataFrame]) -> tuple[list[str], DataFrame]:
    """The key columns of a table, and their values (as ``_<key>``) that break a rule, with the ``_broken`` rules.

    Whole rows, which may hold long texts, take no part: whether a key is repeated or an orphan is told by the keys alone.
    """
    unique = {"primary_key": "row_id"} | ({"unique": schemas.UNIQUE_COLUMNS[table]} if table in schemas.UNIQUE_COLUMNS else {})
    parents = [(key, parent, parent_key) for child, key, parent, parent_key in schemas.FOREIGN_KEYS if child == table]
    names = list(dict.fromkeys([*unique.values(), *(key for key, _, _ in parents)]))
    keys, broken = rows.select(*names), {}
    for rule, key in unique.items():
        shared = keys.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key, F.lit(True).alias(f"_{rule}"))
        keys = keys.join(shared, key, "left")
        broken[rule] = F.col(f"_{rule}").isNotNull()
    broken["primary_key"] = broken["primary_key"] | F.col("row_id").isNull()
    orphan = F.lit(False)
    for k, (key, parent, parent_key) in enumerate(parents):
        known = clean[parent].select(F.col(parent_key).alias(key), F.lit(True).alias(f"_parent{k}"))
        keys = keys.join(known, key, "left")
        orphan = orphan | (F.col(key).isNotNull() & F.col(f"_parent{k}").isNull())
    broken["foreign_key"] = orphan
    rules = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in broken.items()]))
    found = keys.select(*[F.col(name).alias(f"_{name}") for name in names], rules.alias("_broken"))
    return names, found.filter(F.size("_broken") > 0).distinct()


def _judge(df: DataFrame, table: str, clean: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of a table with ``rules``, the names of the rules that each one breaks."""
    rows = _distinct_rows(df, table)
    names, found = _broken_keys(rows, table, clean)
    found = written(found, "broken_keys")
    own = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in _own_rules(table).items()]))
    by_keys = F.coalesce(F.col("_broken"), F.array().cast("array<string>"))
    return rows.join(found, _same(rows, found, names), "left").select(*[rows[c] for c in rows.columns], F.concat(own, by_keys).alias("rules"))


def enforce_constraints(store: Store, t: HospitalTables) -> DataFrame:
    """Write six clean tables to ``store``, and beside each the refused rows, whole, with the ``rules`` they break.

    The rules are those that ``check_constraints`` counts. Of equal rows one is judged and the others are dropped. Rows that
    share a key with a different row are all refused. A row whose parent is refused is refused too, so a patient takes
    admissions, stays, notes and diagnoses along. Returns ``table_name``, ``row_id`` and ``rule`` for each refused row and rule.
    """
    clean: dict[str, DataFrame] = {}
    report = None
    with store.change() as change:
        for table in _ORDER:
            judged = _judge(t[table], table, clean)
            keys = TABLE_KEYS[table]
            change.replace(table, judged.filter(F.size("rules") == 0).drop("rules"), cluster_by=keys, look_up_by=keys[1:])
            change.replace(refused_table(table), judged.filter(F.size("rules") > 0))
            clean[table] = change.read(table)
            refused = change.read(refused_table(table)).select(F.lit(table).alias("table_name"), "row_id", F.explode("rules").alias("rule"))
            report = refused if report is None else report.unionByName(refused)
    return report


def _enforce_sql() -> str:
    """The same rules in SQL, built from the declared ones."""
    steps, reports = [], []
    for table in _ORDER:
        texts = [f.name for f in schemas.TABLE_SCHEMAS[table].fields if f.dataType == schemas.TEXT]
        long = [f"coalesce(length({c}) > {schemas.text_length_limit(c)}, false)" for c in texts if schemas.text_length_limit(c)]
        parents = [
            f"({key} IS NOT NULL AND {key} NOT IN (SELECT {parent_key} FROM clean_{parent}))"
            for child, key, parent, parent_key in schemas.FOREIGN_KEYS if child == table
        ]
        rules = {
            "not_null": " OR ".join(f"{c} IS NULL" for c in schemas.REQUIRED_COLUMNS[table]),
            "length": " OR ".join(long) or "false",
            "primary_key": "row_id IS NULL OR count(*) OVER (PARTITION BY row_id) > 1",
            "foreign_key": " OR ".join(parents) or "false",
        }
        if unique := schemas.UNIQUE_COLUMNS.get(table):
            rules["unique"] = f"{unique} IS NOT NULL AND count(*) OVER (PARTITION BY {unique}) > 1"
        listed = ", ".join(f"CASE WHEN {condition} THEN '{rule}' END" for rule, condition in rules.items())
        steps.append(f"judged_{table} AS MATERIALIZED (SELECT *, list_filter([{listed}], lambda r: r IS NOT NULL) AS rules FROM (SELECT DISTINCT * FROM {table}))")
        steps.append(f"clean_{table} AS (SELECT * FROM judged_{table} WHERE len(rules) = 0)")
        reports.append(f"SELECT '{table}' AS table_name, row_id, unnest(rules) AS rule FROM judged_{table}")
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL ".join(reports)


ENFORCE_CONSTRAINTS_SQL = _enforce_sql()
