"""Reference SQL for flattening patient documents, as flat joins over the tables.

A document embeds the admissions of its patient's ``subject_id``; each
admission embeds the ICU stays and titled diagnoses of its ``hadm_id``.
"""

_EMBEDDED_ADMISSIONS = "patients p JOIN admissions a ON a.subject_id = p.subject_id"
_EMBEDDED_STAYS = f"{_EMBEDDED_ADMISSIONS} JOIN icustays i ON i.hadm_id = a.hadm_id"
_EMBEDDED_DIAGNOSES = (
    f"{_EMBEDDED_ADMISSIONS} JOIN diagnoses_icd dx ON dx.hadm_id = a.hadm_id "
    "LEFT JOIN d_icd_diagnoses d ON d.icd9_code = dx.icd9_code"
)

UNNEST_ADMISSIONS_SQL = f"""
SELECT p.subject_id, a.hadm_id, a.admittime, a.dischtime, a.deathtime, a.admission_type,
       a.admission_location, a.discharge_location, a.insurance, a.language, a.religion,
       a.marital_status, a.ethnicity, a.edregtime, a.edouttime, a.diagnosis,
       a.hospital_expire_flag, a.has_chartevents_data
FROM {_EMBEDDED_ADMISSIONS}
"""

UNNEST_ICUSTAYS_SQL = f"""
SELECT p.subject_id, a.hadm_id, i.icustay_id, i.dbsource, i.first_careunit, i.last_careunit,
       i.first_wardid, i.last_wardid, i.intime, i.outtime, i.los
FROM {_EMBEDDED_STAYS}
"""

UNNEST_DIAGNOSES_SQL = f"""
SELECT p.subject_id, a.hadm_id, dx.seq_num, dx.icd9_code, d.short_title, d.long_title
FROM {_EMBEDDED_DIAGNOSES}
"""
