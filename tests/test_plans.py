"""Physical plans: no Python evaluation, no cartesian products, no single-partition windows."""

from __future__ import annotations

import contextlib
import io

import pytest

from wardflow import jobs

QUESTIONS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == "wardflow.jobs"
    and (
        name.startswith("doc_")
        or name.startswith("unnest_")
        or name
        in {
            "patient_count",
            "patient_roster",
            "admission_history",
            "admissions_per_patient",
            "discharged_to",
            "insured_by",
            "icu_transfers",
            "repeat_icu_patients",
            "stays_in_unit",
            "admission_notes",
            "sample_notes",
            "notes_per_admission",
            "patient_diagnoses",
            "top_diagnoses",
            "icu_admissions_with",
            "never_in_icu",
            "admissions_with_note",
            "patients_with_keyword",
            "valid_discharge_summaries",
            "admissions_with_any_note",
            "patient_summary",
            "patient_summary_all",
            "reconcile_counts",
            "reconcile_nesting",
            "reconcile_nulls",
            "check_foreign_keys",
            "check_constraints",
            "check_required_fields",
            "embedding_profile",
            "compare_results",
            "document_shape",
        }
    )
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUESTIONS)
def test_plan_is_distributed(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    found = [word for word in FORBIDDEN if word in plan]
    assert not found, f"{name}: {found}"
    # A single partition is fine for the last step of a global aggregate (one partial row per
    # task), never for a window over whole tables.
    assert not ("Window" in plan and "SinglePartition" in plan), name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.patient_roster(spark, sf001))
    assert "ReadSchema: struct<subject_id:bigint,gender:string,dob:timestamp_ntz>" in plan
    plan = _plan(jobs.admission_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(subject_id), EqualTo(subject_id,10006)]" in plan
