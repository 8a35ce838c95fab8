"""Migration checks and profiles against reference SQL, and on deliberately damaged data."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import assert_same, connect, spark_rows
from wardflow import jobs
from wardflow.operators import nest, validate
from wardflow.operators import validate_sql as vsql
from wardflow.tables import read_tables

CASES = [
    (jobs.reconcile_counts, vsql.RECONCILE_COUNTS_SQL, False),
    (jobs.row_counts, vsql.ROW_COUNTS_SQL, False),
    (jobs.reconcile_nesting, vsql.RECONCILE_NESTING_SQL, False),
    (jobs.check_required_fields, vsql.CHECK_REQUIRED_FIELDS_SQL, False),
    (jobs.reconcile_nulls, vsql.RECONCILE_NULLS_SQL, False),
    (jobs.check_foreign_keys, vsql.CHECK_FOREIGN_KEYS_SQL, False),
    (jobs.check_constraints, vsql.CHECK_CONSTRAINTS_SQL, False),
    (jobs.sample_patients, vsql.SAMPLE_PATIENTS_SQL, True),
    (jobs.document_shape, vsql.DOCUMENT_SHAPE_SQL, False),
    (jobs.embedding_profile, vsql.EMBEDDING_PROFILE_SQL, False),
    (jobs.validate_migration, vsql.VALIDATE_MIGRATION_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, ordered, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), connect(folder), sql, ordered=ordered)


def test_validate_migration_reports_every_check(spark, sf01):
    report = jobs.validate_migration(spark, sf01)
    checks = {r["check"] for r in report.select("check").distinct().collect()}
    # Clean documents nest every admission, so no patient fails the nesting check.
    assert checks == {"counts", "required", "nulls", "foreign_keys"}
    assert report.filter(F.col("check") == "counts").count() == 5
    assert report.filter(F.col("check") == "required").count() == 22
    assert report.filter(F.col("check") == "nulls").count() == 6
    assert report.filter(F.col("check") == "foreign_keys").count() == 5


def test_validate_migration_lists_failing_patients(spark, sf01):
    t = read_tables(spark, sf01)
    docs = nest.nest_patients(t)
    victim = docs.filter(F.size("admissions") > 0).agg(F.min("subject_id")).first()[0]
    report = validate.validate_migration(
        t,
        docs.filter(F.col("subject_id") != victim),
        nest.note_documents(t),
        jobs.read_incoming(spark, sf01, "patient_json"),
        jobs.read_incoming(spark, sf01, "note_json"),
    )
    nesting = report.filter(F.col("check") == "nesting").collect()
    assert sorted(r["item"] for r in nesting) == [f"{victim}:{k}" for k in ("admissions", "diagnoses", "icustays")]
    assert not any(r["passed"] for r in nesting)


def test_damaged_documents_are_reported_without_stopping(spark, sf01):
    t = read_tables(spark, sf01)
    docs = nest.nest_patients(t)
    # Delete one document and drop one admission element from another.
    victim, trimmed = [r["subject_id"] for r in docs.filter(F.size("admissions") > 1).orderBy("subject_id").limit(2).collect()]
    damaged = docs.filter(F.col("subject_id") != victim).withColumn(
        "admissions",
        F.when(F.col("subject_id") == trimmed, F.slice("admissions", 2, 1000)).otherwise(F.col("admissions")),
    )
    nesting = validate.reconcile_nesting(t, damaged)
    rows = {r["subject_id"]: r for r in nesting.filter(~F.col("passed")).collect()}
    assert rows[victim]["document_missing"] is True
    assert rows[trimmed]["document_admissions"] == rows[trimmed]["table_admissions"] - 1
    counts = {r["entity"]: r for r in validate.reconcile_counts(t, damaged, nest.note_documents(t)).collect()}
    assert counts["patients"]["passed"] is False


def test_orphans_and_duplicate_keys_are_counted(spark):
    # Made-up rows: an admission without a patient and a repeated row_id.
    t = read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    extra = t.admissions.limit(1).withColumn("subject_id", F.lit(-1).cast("bigint"))
    damaged = t.replace(admissions=t.admissions.unionByName(extra))
    edges = {r["edge"]: r["orphans"] for r in validate.check_foreign_keys(damaged).collect()}
    clean = {r["edge"]: r["orphans"] for r in validate.check_foreign_keys(t).collect()}
    assert edges["admission_patient"] == clean["admission_patient"] + 1
    rules = {
        (r["table_name"], r["rule"], r["column_name"]): r["violations"]
        for r in validate.check_constraints(damaged).collect()
    }
    base = {
        (r["table_name"], r["rule"], r["column_name"]): r["violations"]
        for r in validate.check_constraints(t).collect()
    }
    assert rules[("admissions", "primary_key", "row_id")] == base[("admissions", "primary_key", "row_id")] + 2
    assert rules[("admissions", "unique", "hadm_id")] == base[("admissions", "unique", "hadm_id")] + 2


def test_compare_results_counts_copies(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "a")], "k int, v string")
    right = spark.createDataFrame([(1, None), (3, "b")], "k int, v string")
    assert spark_rows(validate.compare_results(left, right)) == [(3, 2, 2, 1)]


def test_nesting_check_on_a_sample(spark, sf01):
    t = read_tables(spark, sf01)
    docs = nest.nest_patients(t)
    sample = validate.sample_patients(t, n=25, seed=3)
    report = validate.reconcile_nesting(t, docs, sample=sample)
    assert sorted(r["subject_id"] for r in report.collect()) == sorted(r["subject_id"] for r in sample.collect())
    assert report.filter(~F.col("passed")).count() == 0


_VALUES = st.one_of(st.none(), st.integers(min_value=0, max_value=3))


@settings(max_examples=6, deadline=None)
@given(
    left=st.lists(st.tuples(_VALUES, _VALUES), max_size=12),
    right=st.lists(st.tuples(_VALUES, _VALUES), max_size=12),
)
def test_compare_results_equals_a_multiset_count(spark, left, right):
    schema = "a int, b int"
    got = spark_rows(validate.compare_results(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)))
    a, b = Counter(left), Counter(right)
    want = (len(left), len(right), sum((a - b).values()), sum((b - a).values()))
    assert got == [want]
