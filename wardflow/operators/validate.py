"""Migration checks and profiles: do the tables and their documents hold the same data?

Every check is one set-based plan over all rows and returns a report
DataFrame; nothing is sampled unless asked for, and no failure stops a
check. Counts over documents are array sizes summed in one pass; counts
over tables are pre-aggregated per key before any join, so a key owning a
large share of the rows is summed map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.functions.arrays import element_count, nested_count, nested_null_count, null_count
from wardflow.functions.jsonkeys import object_elements, present_keys
from wardflow.tables import HospitalTables

def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _labelled_counts(df: DataFrame, counts: dict[str, Column], label: str, value: str) -> DataFrame:
    """One aggregation pass over ``df``, unpivoted to one (label, value) row per count."""
    wide = df.agg(*[F.coalesce(c.cast("bigint"), _zero()).alias(f"c{i}") for i, c in enumerate(counts.values())])
    pairs = [F.struct(F.lit(name).alias(label), F.col(f"c{i}").alias(value)) for i, name in enumerate(counts)]
    return wide.select(F.inline(F.array(*pairs)))


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


# Counts.


def reconcile_counts(t: HospitalTables, docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Row counts of the five record tables against element counts of the documents."""
    adm = F.col("admissions")
    table_side = (
        _labelled_counts(t.patients, {"patients": F.count(F.lit(1))}, "entity", "table_count")
        .unionByName(_labelled_counts(t.admissions, {"admissions": F.count(F.lit(1))}, "entity", "table_count"))
        .unionByName(_labelled_counts(t.diagnoses_icd, {"diagnoses": F.count(F.lit(1))}, "entity", "table_count"))
        .unionByName(_labelled_counts(t.icustays, {"icustays": F.count(F.lit(1))}, "entity", "table_count"))
        .unionByName(_labelled_counts(t.noteevents, {"notes": F.count(F.lit(1))}, "entity", "table_count"))
    )
    document_side = _labelled_counts(
        docs,
        {
            "patients": F.count(F.lit(1)),
            "admissions": F.sum(element_count(adm)),
            "diagnoses": F.sum(nested_count(adm, "diagnoses_icd")),
            "icustays": F.sum(nested_count(adm, "icustays")),
        },
        "entity",
        "document_count",
    ).unionByName(_labelled_counts(notes, {"notes": F.count(F.lit(1))}, "entity", "document_count"))
    return table_side.join(document_side, "entity").select(
        "entity",
        "table_count",
        "document_count",
        (F.col("table_count") == F.col("document_count")).alias("passed"),
    )


def row_counts(t: HospitalTables, docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Post-load row counts of the five record tables and the two document collections."""
    frames = [
        ("patients", t.patients),
        ("admissions", t.admissions),
        ("icustays", t.icustays),
        ("diagnoses_icd", t.diagnoses_icd),
        ("noteevents", t.noteevents),
        ("patient_documents", docs),
        ("note_documents", notes),
    ]
    result = None
    for name, df in frames:
        part = _labelled_counts(df, {name: F.count(F.lit(1))}, "name", "rows")
        result = part if result is None else result.unionByName(part)
    return result


# Nesting.


def reconcile_nesting(t: HospitalTables, docs: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Per patient, table counts reached through ``hadm_id`` against the document's element counts.

    Every patient is checked unless ``sample`` (rows with ``subject_id``, e.g.
    from :func:`sample_patients`) narrows the check to those patients.
    """
    if sample is not None:
        chosen = sample.select("subject_id").distinct()
        t = t.replace(
            patients=t.patients.join(chosen, "subject_id", "left_semi"),
            admissions=t.admissions.join(chosen, "subject_id", "left_semi"),
        )
        docs = docs.join(chosen, "subject_id", "left_semi")
    keys = t.admissions.select("subject_id", "hadm_id")
    admissions = keys.groupBy("subject_id").agg(F.count(F.lit(1)).alias("table_admissions"))
    distinct_keys = keys.distinct()
    stays = t.icustays.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("s"))
    diagnoses = t.diagnoses_icd.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("d"))
    children = (
        distinct_keys.join(stays, "hadm_id", "left")
        .join(diagnoses, "hadm_id", "left")
        .groupBy("subject_id")
        .agg(F.sum(F.coalesce("s", _zero())).alias("table_icustays"), F.sum(F.coalesce("d", _zero())).alias("table_diagnoses"))
    )
    adm = F.col("admissions")
    document = docs.groupBy("subject_id").agg(
        F.sum(element_count(adm)).alias("document_admissions"),
        F.sum(nested_count(adm, "icustays")).alias("document_icustays"),
        F.sum(nested_count(adm, "diagnoses_icd")).alias("document_diagnoses"),
    )
    subjects = t.patients.select("subject_id").unionByName(docs.select("subject_id")).distinct()
    joined = (
        subjects.join(admissions, "subject_id", "left")
        .join(children, "subject_id", "left")
        .join(document, "subject_id", "left")
    )
    counts = [
        "table_admissions",
        "table_icustays",
        "table_diagnoses",
        "document_admissions",
        "document_icustays",
        "document_diagnoses",
    ]
    report = joined.select(
        "subject_id",
        *[F.coalesce(F.col(c).cast("bigint"), _zero()).alias(c) for c in counts],
        F.col("document_admissions").isNull().alias("document_missing"),
    )
    return report.withColumn(
        "passed",
        ~F.col("document_missing")
        & (F.col("table_admissions") == F.col("document_admissions"))
        & (F.col("table_icustays") == F.col("document_icustays"))
        & (F.col("table_diagnoses") == F.col("document_diagnoses")),
    )


# Required keys of raw records.

# Keys each level of an incoming record must carry; a key present with null passes.
REQUIRED_KEYS: dict[str, tuple[str, ...]] = {
    "patient": ("subject_id", "gender", "dob", "admissions"),
    "admission": ("hadm_id", "admittime", "dischtime", "diagnosis", "icustays", "diagnoses_icd"),
    "icustay": ("icustay_id", "intime", "outtime", "los"),
    "diagnosis": ("icd9_code", "short_title", "long_title"),
    "note": ("subject_id", "hadm_id", "chartdate", "category", "text"),
}


def _missing_keys(objects: DataFrame, level: str) -> DataFrame:
    keys = present_keys(F.col("obj"))
    counts = {f"{level}.{field}": _count_if(~F.array_contains(keys, field)) for field in REQUIRED_KEYS[level]}
    return _labelled_counts(objects, counts, "item", "missing")


def check_required_fields(patient_json: DataFrame, note_json: DataFrame) -> DataFrame:
    """Objects lacking each required key, per nesting level of the raw records."""
    patients = patient_json.select(F.col("body").alias("obj"))
    admissions = object_elements(patients, "obj", "admissions")
    stays = object_elements(admissions, "obj", "icustays")
    diagnoses = object_elements(admissions, "obj", "diagnoses_icd")
    notes = note_json.select(F.col("body").alias("obj"))
    parts = [
        _missing_keys(patients, "patient"),
        _missing_keys(admissions, "admission"),
        _missing_keys(stays, "icustay"),
        _missing_keys(diagnoses, "diagnosis"),
        _missing_keys(notes, "note"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    item = F.split(F.col("item"), r"\.", 2)
    return result.select(item[0].alias("level"), item[1].alias("field"), "missing")


# NULLs.


def reconcile_nulls(t: HospitalTables, docs: DataFrame, notes: DataFrame) -> DataFrame:
    """NULL counts of six fields in the tables against their document counterparts."""
    table_side = (
        _labelled_counts(
            t.patients,
            {"patients.dod": _count_if(F.col("dod").isNull()), "patients.dod_hosp": _count_if(F.col("dod_hosp").isNull())},
            "pair",
            "table_nulls",
        )
        .unionByName(_labelled_counts(t.admissions, {"admissions.deathtime": _count_if(F.col("deathtime").isNull())}, "pair", "table_nulls"))
        .unionByName(_labelled_counts(t.icustays, {"icustays.outtime": _count_if(F.col("outtime").isNull())}, "pair", "table_nulls"))
        .unionByName(_labelled_counts(t.noteevents, {"noteevents.chartdate": _count_if(F.col("chartdate").isNull())}, "pair", "table_nulls"))
        .unionByName(_labelled_counts(t.diagnoses_icd, {"diagnoses_icd.icd9_code": _count_if(F.col("icd9_code").isNull())}, "pair", "table_nulls"))
    )
    adm = F.col("admissions")

    document_side = _labelled_counts(
        docs,
        {
            "patients.dod": _count_if(F.col("dod").isNull()),
            "patients.dod_hosp": _count_if(F.col("dod_hosp").isNull()),
            "admissions.deathtime": F.sum(null_count(adm.getField("deathtime"))),
            "icustays.outtime": F.sum(nested_null_count(adm, "icustays", "outtime")),
            "diagnoses_icd.icd9_code": F.sum(nested_null_count(adm, "diagnoses_icd", "long_title")),
        },
        "pair",
        "document_nulls",
    ).unionByName(_labelled_counts(notes, {"noteevents.chartdate": _count_if(F.col("chartdate").isNull())}, "pair", "document_nulls"))
    return table_side.join(document_side, "pair").select(
        "pair", "table_nulls", "document_nulls", (F.col("table_nulls") == F.col("document_nulls")).alias("passed")
    )


# Keys and declared rules of the tables.

# The five parent-child edges checked after a load: (edge, child, key, parent).
FOREIGN_KEY_EDGES: tuple[tuple[str, str, str, str], ...] = (
    ("admission_patient", "admissions", "subject_id", "patients"),
    ("icustay_admission", "icustays", "hadm_id", "admissions"),
    ("diagnosis_admission", "diagnoses_icd", "hadm_id", "admissions"),
    ("note_patient", "noteevents", "subject_id", "patients"),
    ("note_admission", "noteevents", "hadm_id", "admissions"),
)


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    parent_keys = parent.select(F.col(parent_key or key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return child.select(key).join(parent_keys, key, "left_anti")


def check_foreign_keys(t: HospitalTables, edges: Sequence[tuple[str, str, str, str]] = FOREIGN_KEY_EDGES) -> DataFrame:
    """Child rows whose key is NULL or names no parent, per edge."""
    result = None
    for edge, child, key, parent in edges:
        part = _labelled_counts(_orphans(t[child], key, t[parent]), {edge: F.count(F.lit(1))}, "edge", "orphans")
        result = part if result is None else result.unionByName(part)
    return result


def _rule_rows(df: DataFrame, table: str, rules: dict[tuple[str, str], Column]) -> DataFrame:
    labelled = {f"{table}|{rule}|{column}": cond for (rule, column), cond in rules.items()}
    counts = _labelled_counts(df, labelled, "key", "violations")
    key = F.split(F.col("key"), r"\|")
    return counts.select(
        key[0].alias("table_name"), key[1].alias("rule"), key[2].alias("column_name"), "violations"
    )


def _shared_key_rows(df: DataFrame, table: str, rule: str, column: str, count_nulls: bool) -> DataFrame:
    """Rows whose ``column`` value is shared with another row (and, if asked, NULL rows)."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    shared = F.col("n") > 1
    bad = (F.col(column).isNull() | shared) if count_nulls else (F.col(column).isNotNull() & shared)
    return _rule_rows(per_value, table, {(rule, column): F.sum(F.when(bad, F.col("n")).otherwise(0))})


def check_constraints(t: HospitalTables) -> DataFrame:
    """Violating rows per declared rule: primary keys, unique keys, NOT NULL, lengths, foreign keys."""
    parts: list[DataFrame] = []
    for table, schema in schemas.TABLE_SCHEMAS.items():
        df = t[table]
        parts.append(_shared_key_rows(df, table, "primary_key", "row_id", count_nulls=True))
        if table in schemas.UNIQUE_COLUMNS:
            parts.append(_shared_key_rows(df, table, "unique", schemas.UNIQUE_COLUMNS[table], count_nulls=False))
        rules: dict[tuple[str, str], Column] = {}
        for column in schemas.REQUIRED_COLUMNS[table]:
            rules[("not_null", column)] = _count_if(F.col(column).isNull())
        for field in schema.fields:
            limit = schemas.text_length_limit(field.name)
            if field.dataType == schemas.TEXT and limit is not None:
                rules[("length", field.name)] = _count_if(F.length(field.name) > limit)
        parts.append(_rule_rows(df, table, rules))
    for child, column, parent, parent_column in schemas.FOREIGN_KEYS:
        orphans = _orphans(t[child].filter(F.col(column).isNotNull()), column, t[parent], parent_column)
        parts.append(_rule_rows(orphans, child, {("foreign_key", column): F.count(F.lit(1))}))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Sampling and profiles.


def sample_patients_fraction(t: HospitalTables, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A random share of all patients for spot checks, each drawn with probability ``fraction``.

    A hash of the patient's id and the seed decides, so the same patients are
    drawn however the rows are ordered or laid out in files.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "subject_id"), 11) / float(1 << 53)
    return t.patients.filter(draw < fraction)


def sample_patients(t: HospitalTables, n: int = 100, seed: int = 0) -> DataFrame:
    """A reproducible sample of ``n`` patients for spot checks.

    These are the ``n`` patients with the smallest MD5 of
    ``'<subject_id>:<seed>'``, which any engine can reproduce.
    """
    digest = F.md5(F.concat(F.col("subject_id").cast("string"), F.lit(f":{seed}")))
    return (
        t.patients.withColumn("_digest", digest)
        .orderBy(F.col("_digest").asc(), F.col("subject_id").asc())
        .limit(n)
        .drop("_digest")
    )


def document_shape(patient_json: DataFrame) -> DataFrame:
    """Per raw patient record: its id and the sizes of its nested arrays (absent or null count 0)."""
    shape = (
        "subject_id bigint, noteevents array<string>, "
        "admissions array<struct<icustays: array<string>, diagnoses_icd: array<string>>>"
    )
    parsed = patient_json.select("doc_id", F.from_json("body", shape).alias("r"))
    adm = F.col("r.admissions")
    return parsed.select(
        "doc_id",
        F.col("r.subject_id").alias("subject_id"),
        element_count(adm).alias("admissions"),
        nested_count(adm, "icustays").alias("icustays"),
        nested_count(adm, "diagnoses_icd").alias("diagnoses"),
        element_count(F.col("r.noteevents")).alias("notes"),
    )


def embedding_profile(docs: DataFrame) -> DataFrame:
    """Totals and averages of embedded children, and the longest diagnosis list on one admission."""
    adm = F.col("admissions")
    per_admission_dx = F.transform(adm.getField("diagnoses_icd"), element_count)
    totals = docs.agg(
        F.count(F.lit(1)).alias("patients"),
        F.coalesce(F.sum(element_count(adm)), _zero()).alias("total_admissions"),
        F.coalesce(F.sum(nested_count(adm, "icustays")), _zero()).alias("total_icustays"),
        F.coalesce(F.sum(nested_count(adm, "diagnoses_icd")), _zero()).alias("total_diagnoses"),
        F.coalesce(F.max(F.array_max(per_admission_dx)), _zero()).alias("max_diagnoses_per_admission"),
    )

    def ratio(num: str, den: str) -> Column:
        return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))

    return totals.select(
        "patients",
        "total_admissions",
        "total_icustays",
        "total_diagnoses",
        ratio("total_admissions", "patients").alias("avg_admissions_per_patient"),
        ratio("total_icustays", "total_admissions").alias("avg_icustays_per_admission"),
        ratio("total_diagnoses", "total_admissions").alias("avg_diagnoses_per_admission"),
        F.col("max_diagnoses_per_admission").cast("bigint").alias("max_diagnoses_per_admission"),
    )


def compare_results(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compare two results as multisets on shared columns, NULL equal to NULL.

    One row: both row counts and the copies present on one side only. Both
    sides are tagged, unioned and counted per distinct row in a single
    shuffle, so no side is collected.
    """
    if columns is None:
        columns = [c for c in left.columns if c in set(right.columns)]
    taken = set(columns)

    def fresh(name: str) -> str:
        while name in taken:
            name = "_" + name
        taken.add(name)
        return name

    lt, rt, a, b = fresh("_left_tag"), fresh("_right_tag"), fresh("_left_copies"), fresh("_right_copies")
    types = dict(left.select(*columns).dtypes)
    tagged = left.select(*columns, F.lit(1).alias(lt), F.lit(0).alias(rt)).unionByName(
        right.select(*[F.col(c).cast(types[c]).alias(c) for c in columns], F.lit(0).alias(lt), F.lit(1).alias(rt))
    )
    per_row = tagged.groupBy(*columns).agg(F.sum(lt).alias(a), F.sum(rt).alias(b))
    return per_row.agg(
        F.coalesce(F.sum(a), _zero()).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum(b), _zero()).cast("bigint").alias("right_rows"),
        F.coalesce(F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0))), _zero()).cast("bigint").alias("only_left"),
        F.coalesce(F.sum(F.greatest(F.col(b) - F.col(a), F.lit(0))), _zero()).cast("bigint").alias("only_right"),
    )


def validate_migration(
    t: HospitalTables, docs: DataFrame, notes: DataFrame, patient_json: DataFrame, note_json: DataFrame
) -> DataFrame:
    """All migration checks as one report: (check, item, table_value, document_value, passed)."""
    zero = _zero()
    counts = reconcile_counts(t, docs, notes).select(
        F.lit("counts").alias("check"),
        F.col("entity").alias("item"),
        F.col("table_count").alias("table_value"),
        F.col("document_count").alias("document_value"),
        "passed",
    )
    required = check_required_fields(patient_json, note_json).select(
        F.lit("required").alias("check"),
        F.concat_ws(".", "level", "field").alias("item"),
        F.col("missing").alias("table_value"),
        zero.alias("document_value"),
        (F.col("missing") == 0).alias("passed"),
    )
    failing = reconcile_nesting(t, docs).filter(~F.col("passed"))
    kinds = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.col(f"table_{kind}").alias("table_value"),
                F.col(f"document_{kind}").alias("document_value"),
            )
            for kind in ("admissions", "icustays", "diagnoses")
        ]
    )
    nesting = failing.select("subject_id", "document_missing", F.inline(kinds)).select(
        F.lit("nesting").alias("check"),
        F.concat(F.col("subject_id").cast("string"), F.lit(":"), F.col("kind")).alias("item"),
        "table_value",
        "document_value",
        (~F.col("document_missing") & (F.col("table_value") == F.col("document_value"))).alias("passed"),
    )
    nulls = reconcile_nulls(t, docs, notes).select(
        F.lit("nulls").alias("check"),
        F.col("pair").alias("item"),
        F.col("table_nulls").alias("table_value"),
        F.col("document_nulls").alias("document_value"),
        "passed",
    )
    keys = check_foreign_keys(t).select(
        F.lit("foreign_keys").alias("check"),
        F.col("edge").alias("item"),
        F.col("orphans").alias("table_value"),
        zero.alias("document_value"),
        (F.col("orphans") == 0).alias("passed"),
    )
    return counts.unionByName(required).unionByName(nesting).unionByName(nulls).unionByName(keys)
