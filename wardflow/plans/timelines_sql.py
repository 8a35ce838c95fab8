"""Reference SQL for next stays and patient timelines."""

READMISSIONS_SQL = """
SELECT a.subject_id, a.hadm_id, n.hadm_id AS next_hadm_id,
       (epoch_us(n.admittime) - epoch_us(a.dischtime)) / 86400e6 AS days_to_next,
       coalesce((epoch_us(n.admittime) - epoch_us(a.dischtime)) / 86400e6 BETWEEN 0 AND 30, false) AS readmitted
FROM admissions a LEFT JOIN admissions n ON n.subject_id = a.subject_id AND n.admittime > a.admittime
QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY n.admittime, n.hadm_id) = 1
"""

PATIENT_JOURNEY_SQL = """
WITH notes AS (SELECT DISTINCT row_id, subject_id, hadm_id, category, coalesce(charttime, chartdate) AS t FROM noteevents),
events AS (
    SELECT subject_id, hadm_id, hadm_id AS source_id, 'ed_arrival' AS event, edregtime AS event_time, NULL AS detail FROM admissions
    UNION ALL SELECT subject_id, hadm_id, hadm_id, 'ed_departure', edouttime, NULL FROM admissions
    UNION ALL SELECT subject_id, hadm_id, hadm_id, 'admission', admittime, admission_type FROM admissions
    UNION ALL SELECT subject_id, hadm_id, hadm_id, 'discharge', dischtime, discharge_location FROM admissions
    UNION ALL SELECT subject_id, hadm_id, hadm_id, 'death', deathtime, NULL FROM admissions
    UNION ALL SELECT subject_id, hadm_id, icustay_id, 'icu_in', intime, first_careunit FROM icustays
    UNION ALL SELECT subject_id, hadm_id, icustay_id, 'icu_out', outtime, last_careunit FROM icustays
    UNION ALL SELECT subject_id, hadm_id, row_id, 'note', t, category FROM notes
)
SELECT subject_id, rank() OVER (PARTITION BY subject_id ORDER BY event_time) AS step, event_time, event, hadm_id, source_id, detail
FROM events WHERE event_time IS NOT NULL
"""
