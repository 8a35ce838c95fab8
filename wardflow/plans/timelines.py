"""Questions about the order of events: each stay's next stay, and every patient's events as one timeline.

One patient may own a large share of all events, so no task ever sorts all events of a patient. Events are first summed up by
their distinct times, times are ordered within a month, and months, of which there are few, within the patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.sources.store import Store
from wardflow.tables import HospitalTables

TIMELINES = "patient_timelines"


def _by_month(times: DataFrame, time: str) -> tuple[DataFrame, Window, Window]:
    """``times`` with their month, the order of times within a month, and the order of a patient's months."""
    with_month = times.withColumn("month", F.date_trunc("month", F.col(time)))
    return with_month, Window.partitionBy("subject_id", "month").orderBy(time), Window.partitionBy("subject_id").orderBy("month")


def readmissions(t: HospitalTables, days: float = 30) -> DataFrame:
    """For each stay the same patient's next one, and whether it began within ``days`` days of the discharge.

    The next stay is the first that was admitted later, ties by the smaller ``hadm_id``. Stays without an admission time have no
    next stay and are none. ``days_to_next`` is negative if the next stay began before the discharge.
    """
    stays = t.admissions.select("subject_id", "hadm_id", "admittime", "dischtime")
    dated = stays.filter(F.col("subject_id").isNotNull() & F.col("admittime").isNotNull())
    starts = dated.groupBy("subject_id", "admittime").agg(F.min("hadm_id").alias("hadm_id"))
    starts, within, months = _by_month(starts, "admittime")
    start = F.struct("admittime", "hadm_id")
    firsts = starts.groupBy("subject_id", "month").agg(F.min(start).alias("first"))
    firsts = firsts.select("subject_id", "month", F.lead("first").over(months).alias("later"))
    nexts = starts.withColumn("next", F.lead(start).over(within)).join(firsts, ["subject_id", "month"])
    nexts = nexts.select("subject_id", "admittime", F.coalesce("next", "later").alias("next"))
    joined = stays.join(nexts, ["subject_id", "admittime"], "left")
    gap = (_micros(F.col("next.admittime")) - _micros(F.col("dischtime"))) / F.lit(86_400e6)
    return joined.select("subject_id", "hadm_id", F.col("next.hadm_id").alias("next_hadm_id"), gap.alias("days_to_next")).withColumn(
        "readmitted", F.coalesce(F.col("days_to_next").between(0, days), F.lit(False))
    )


def _micros(time: Column) -> Column:
    return F.unix_micros(time.cast("timestamp"))


def _events(df: DataFrame, source: str, kinds: dict[str, tuple[str, str | None]]) -> DataFrame:
    """One row for each event of ``kinds`` (name: time and detail column) that has a time."""
    parts = [
        F.struct(
            F.lit(name).alias("event"), F.col(time).cast("timestamp_ntz").alias("event_time"),
            (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"),
        )
        for name, (time, detail) in kinds.items()
    ]
    rows = df.select("subject_id", "hadm_id", F.col(source).alias("source_id"), F.explode(F.array(*parts)).alias("e"))
    return rows.select("subject_id", "hadm_id", "source_id", "e.*").filter(F.col("event_time").isNotNull())


def patient_journey(t: HospitalTables) -> DataFrame:
    """Every timed event of every patient, from emergency room to notes, discharge and death.

    ``step`` is one more than the number of the patient's earlier events, so simultaneous events share a step. Events without a
    time are left out, and note rows delivered twice count once. Events of unknown patients or admissions are kept.
    """
    of_stays = {
        "ed_arrival": ("edregtime", None), "ed_departure": ("edouttime", None), "admission": ("admittime", "admission_type"),
        "discharge": ("dischtime", "discharge_location"), "death": ("deathtime", None),
    }
    notes = t.noteevents.select("row_id", "subject_id", "hadm_id", "category", F.coalesce("charttime", F.col("chartdate").cast("timestamp_ntz")).alias("time"))
    events = (
        _events(t.admissions, "hadm_id", of_stays)
        .unionByName(_events(t.icustays, "icustay_id", {"icu_in": ("intime", "first_careunit"), "icu_out": ("outtime", "last_careunit")}))
        .unionByName(_events(notes.distinct(), "row_id", {"note": ("time", "category")}))
    )
    times, within, months = _by_month(events.groupBy("subject_id", "event_time").agg(F.count("*").alias("n")), "event_time")
    earlier = F.coalesce(F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = times.groupBy("subject_id", "month").agg(F.sum("n").alias("n"))
    before = before.select("subject_id", "month", F.coalesce(F.sum("n").over(months.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    same_month = [F.col("s.subject_id").eqNullSafe(F.col("b.subject_id")), F.col("s.month") == F.col("b.month")]
    steps = times.withColumn("earlier", earlier).alias("s").join(before.alias("b"), same_month)
    steps = steps.select("s.subject_id", "s.event_time", (F.col("earlier") + F.col("before") + 1).alias("step"))
    same_time = [F.col("e.subject_id").eqNullSafe(F.col("t.subject_id")), F.col("e.event_time") == F.col("t.event_time")]
    return events.alias("e").join(steps.alias("t"), same_time).select(
        "e.subject_id", "t.step", "e.event_time", "e.event", "e.hadm_id", "e.source_id", "e.detail"
    )


def store_timelines(store: Store, t: HospitalTables) -> DataFrame:
    """Write all timelines so that a lookup by patient or admission reads few files, and return them as stored."""
    return store.replace(TIMELINES, patient_journey(t), cluster_by=("subject_id", "event_time"), look_up_by=("hadm_id",))
