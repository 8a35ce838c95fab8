"""Reference SQL for the questions over documents, with their default parameters.

The statements state each document question in flat SQL over the tables:
a patient document exists per patients row, embeds the admissions of its
``subject_id``, and each admission embeds the ICU stays and diagnoses of
its ``hadm_id``, diagnoses titled through the dictionary (unknown codes
untitled). Note documents are the note rows. They share no code with the
nesting in Spark, so they test it as well as the questions.
"""

# The embedded rows of every document, as flat joins.
_EMBEDDED_ADMISSIONS = "patients p JOIN admissions a ON a.subject_id = p.subject_id"
_EMBEDDED_STAYS = f"{_EMBEDDED_ADMISSIONS} JOIN icustays i ON i.hadm_id = a.hadm_id"
_EMBEDDED_DIAGNOSES = (
    f"{_EMBEDDED_ADMISSIONS} JOIN diagnoses_icd dx ON dx.hadm_id = a.hadm_id "
    "LEFT JOIN d_icd_diagnoses d ON d.icd9_code = dx.icd9_code"
)

DOC_ADMISSIONS_PER_PATIENT_SQL = f"""
SELECT p.subject_id AS patient_id, COUNT(*) AS number_of_admissions
FROM {_EMBEDDED_ADMISSIONS}
GROUP BY p.row_id, p.subject_id
ORDER BY number_of_admissions DESC, patient_id
"""

DOC_DISCHARGED_TO_SQL = """
SELECT p.subject_id AS patient_id, p.gender, p.dob AS date_of_birth
FROM patients p
WHERE EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = p.subject_id AND a.discharge_location = 'HOME')
ORDER BY patient_id
"""

DOC_INSURED_BY_SQL = f"""
SELECT p.subject_id, p.gender, p.dob, a.insurance
FROM {_EMBEDDED_ADMISSIONS}
WHERE a.insurance = 'Private'
"""

DOC_ICU_TRANSFERS_SQL = f"""
SELECT DISTINCT p.subject_id, p.gender, p.dob, i.icustay_id,
       i.first_careunit AS transfer_from, i.last_careunit AS transfer_to
FROM {_EMBEDDED_STAYS}
WHERE i.first_careunit IS DISTINCT FROM i.last_careunit
"""

DOC_REPEAT_ICU_PATIENTS_SQL = f"""
SELECT p.subject_id, p.gender, p.dob, COUNT(*) AS icu_stay_count
FROM {_EMBEDDED_STAYS}
GROUP BY p.row_id, p.subject_id, p.gender, p.dob
HAVING COUNT(*) > 1
"""

DOC_STAYS_IN_UNIT_SQL = f"""
SELECT p.subject_id, p.gender, p.dob, i.first_careunit, i.last_careunit
FROM {_EMBEDDED_STAYS}
WHERE i.first_careunit = 'MICU' AND i.last_careunit = 'MICU'
"""

DOC_ADMISSION_NOTES_SQL = """
SELECT hadm_id, subject_id, category, description, text FROM noteevents WHERE hadm_id = 104697
"""

DOC_PATIENT_DIAGNOSES_SQL = f"""
SELECT p.subject_id, dx.icd9_code, d.short_title, d.long_title
FROM {_EMBEDDED_DIAGNOSES}
WHERE p.subject_id = 10006
"""

DOC_TOP_DIAGNOSES_SQL = f"""
SELECT diagnosis_count, short_title, long_title FROM (
    SELECT dx.icd9_code AS code, d.short_title, d.long_title, COUNT(*) AS diagnosis_count
    FROM {_EMBEDDED_DIAGNOSES}
    GROUP BY dx.icd9_code, d.short_title, d.long_title
)
ORDER BY diagnosis_count DESC, code ASC NULLS LAST, short_title ASC NULLS LAST, long_title ASC NULLS LAST
LIMIT 5
"""

DOC_ADMISSIONS_WITH_NOTE_SQL = """
SELECT DISTINCT n.subject_id, p.gender, n.hadm_id
FROM noteevents n JOIN patients p ON p.subject_id = n.subject_id
WHERE n.category = 'Radiology'
"""

DOC_VALID_DISCHARGE_SUMMARIES_SQL = """
SELECT DISTINCT n.subject_id, n.hadm_id, p.dob
FROM noteevents n JOIN patients p ON p.subject_id = n.subject_id
WHERE n.category = 'Discharge summary' AND (n.iserror IS NULL OR n.iserror != 1)
"""

DOC_ADMISSIONS_WITH_ANY_NOTE_SQL = """
SELECT DISTINCT subject_id, hadm_id FROM noteevents WHERE category IN ('Radiology', 'ECG')
"""

DOC_PATIENT_SUMMARY_ALL_SQL = """
SELECT p.subject_id, p.gender, p.dob,
       (SELECT COUNT(*) FROM admissions a WHERE a.subject_id = p.subject_id) AS total_admissions,
       (SELECT COUNT(*) FROM admissions a JOIN icustays i ON i.hadm_id = a.hadm_id
         WHERE a.subject_id = p.subject_id) AS total_icu_stays,
       (SELECT COUNT(*) FROM admissions a JOIN diagnoses_icd dx ON dx.hadm_id = a.hadm_id
          LEFT JOIN d_icd_diagnoses d ON d.icd9_code = dx.icd9_code
         WHERE a.subject_id = p.subject_id) AS total_diagnoses
FROM patients p
"""

DOC_PATIENT_SUMMARY_SQL = f"""
SELECT * FROM ({DOC_PATIENT_SUMMARY_ALL_SQL}) WHERE subject_id = 10104
"""


def _fields(alias: str, names: str) -> str:
    return ", ".join(f"{n} := {alias}.{n}" for n in names.split())


def _order(alias: str, names: str) -> str:
    return ", ".join(f"{alias}.{n} ASC NULLS FIRST" for n in names.split())


_STAY = "icustay_id dbsource first_careunit last_careunit first_wardid last_wardid intime outtime los"
_ADMISSION = (
    "hadm_id admittime dischtime deathtime admission_type admission_location discharge_location insurance "
    "language religion marital_status ethnicity edregtime edouttime diagnosis hospital_expire_flag "
    "has_chartevents_data"
)

# Patient documents built in SQL: arrays ordered like sorted structs (every field ascending,
# NULL first); a parent without children holds an empty array.
PATIENT_DOCUMENTS_SQL = f"""
WITH stays AS (
    SELECT i.hadm_id, list(struct_pack({_fields('i', _STAY)}) ORDER BY {_order('i', _STAY)}) AS icustays
    FROM icustays i GROUP BY i.hadm_id
), dx AS (
    SELECT x.hadm_id,
           list(struct_pack(seq_num := x.seq_num, icd9_code := x.icd9_code,
                            short_title := d.short_title, long_title := d.long_title)
                ORDER BY x.seq_num ASC NULLS FIRST, x.icd9_code ASC NULLS FIRST,
                         d.short_title ASC NULLS FIRST, d.long_title ASC NULLS FIRST) AS diagnoses_icd
    FROM diagnoses_icd x LEFT JOIN d_icd_diagnoses d ON d.icd9_code = x.icd9_code
    GROUP BY x.hadm_id
), adm AS (
    SELECT a.subject_id,
           list(struct_pack({_fields('a', _ADMISSION)},
                            icustays := COALESCE(s.icustays, []), diagnoses_icd := COALESCE(x.diagnoses_icd, []))
                ORDER BY {_order('a', _ADMISSION)}) AS admissions
    FROM admissions a LEFT JOIN stays s ON s.hadm_id = a.hadm_id LEFT JOIN dx x ON x.hadm_id = a.hadm_id
    GROUP BY a.subject_id
)
SELECT p.subject_id AS _id, p.subject_id, p.gender, p.dob, p.dod, p.dod_hosp, p.dod_ssn, p.expire_flag,
       COALESCE(adm.admissions, []) AS admissions
FROM patients p LEFT JOIN adm ON adm.subject_id = p.subject_id
"""

DOC_ADMISSION_HISTORY_SQL = f"""
SELECT e.* FROM (
    SELECT unnest(admissions) AS e FROM ({PATIENT_DOCUMENTS_SQL}) WHERE subject_id = 10006
) ORDER BY e.admittime ASC NULLS FIRST, e.hadm_id
"""

DOC_ICU_ADMISSIONS_WITH_SQL = f"""
SELECT {", ".join(f"e.{n}" for n in _ADMISSION.split())},
       list_min(e.icustays) AS icustays,
       list_filter(e.diagnoses_icd, lambda d: d.icd9_code = '401.9')[1] AS diagnoses_icd
FROM (SELECT unnest(admissions) AS e FROM ({PATIENT_DOCUMENTS_SQL}))
WHERE len(e.icustays) > 0 AND len(list_filter(e.diagnoses_icd, lambda d: d.icd9_code = '401.9')) > 0
"""

DOC_NEVER_IN_ICU_SQL = f"""
SELECT * FROM ({PATIENT_DOCUMENTS_SQL}) docs
WHERE NOT EXISTS (
    SELECT 1 FROM admissions a JOIN icustays i ON i.hadm_id = a.hadm_id WHERE a.subject_id = docs.subject_id
)
ORDER BY subject_id
"""

DOC_PATIENTS_WITH_KEYWORD_SQL = f"""
SELECT * FROM ({PATIENT_DOCUMENTS_SQL}) docs
WHERE subject_id IN (
    SELECT subject_id FROM noteevents WHERE category = 'Radiology' AND regexp_matches(text, 'chest', 'i')
)
"""
