"""Reference SQL for the migration checks and profiles, over the tables and raw records.

Patient documents are stated as flat joins: one document per patients row,
embedding the admissions of its ``subject_id`` and, per admission, the ICU
stays and titled diagnoses of its ``hadm_id``. Note documents are the note
rows. Raw records are read with SQL JSON functions, which keep absent keys
apart from null ones.
"""

from wardflow import schemas
from wardflow.operators.unnest_sql import _EMBEDDED_ADMISSIONS, _EMBEDDED_DIAGNOSES, _EMBEDDED_STAYS

RECONCILE_COUNTS_SQL = f"""
WITH t(entity, table_count) AS (
    SELECT 'patients', (SELECT COUNT(*) FROM patients)
    UNION ALL SELECT 'admissions', (SELECT COUNT(*) FROM admissions)
    UNION ALL SELECT 'diagnoses', (SELECT COUNT(*) FROM diagnoses_icd)
    UNION ALL SELECT 'icustays', (SELECT COUNT(*) FROM icustays)
    UNION ALL SELECT 'notes', (SELECT COUNT(*) FROM noteevents)
), d(entity, document_count) AS (
    SELECT 'patients', (SELECT COUNT(*) FROM patients)
    UNION ALL SELECT 'admissions', (SELECT COUNT(*) FROM {_EMBEDDED_ADMISSIONS})
    UNION ALL SELECT 'diagnoses', (SELECT COUNT(*) FROM {_EMBEDDED_DIAGNOSES})
    UNION ALL SELECT 'icustays', (SELECT COUNT(*) FROM {_EMBEDDED_STAYS})
    UNION ALL SELECT 'notes', (SELECT COUNT(*) FROM noteevents)
)
SELECT entity, table_count, document_count, table_count = document_count AS passed
FROM t JOIN d USING (entity)
"""

ROW_COUNTS_SQL = """
SELECT 'patients' AS name, COUNT(*) AS rows FROM patients
UNION ALL SELECT 'admissions', COUNT(*) FROM admissions
UNION ALL SELECT 'icustays', COUNT(*) FROM icustays
UNION ALL SELECT 'diagnoses_icd', COUNT(*) FROM diagnoses_icd
UNION ALL SELECT 'noteevents', COUNT(*) FROM noteevents
UNION ALL SELECT 'patient_documents', COUNT(*) FROM patients
UNION ALL SELECT 'note_documents', COUNT(*) FROM noteevents
"""

RECONCILE_NESTING_SQL = f"""
WITH keys AS (SELECT DISTINCT subject_id, hadm_id FROM admissions),
ta AS (SELECT subject_id, COUNT(*) AS n FROM admissions GROUP BY subject_id),
ti AS (SELECT k.subject_id, COUNT(*) AS n FROM keys k JOIN icustays i ON i.hadm_id = k.hadm_id GROUP BY k.subject_id),
td AS (SELECT k.subject_id, COUNT(*) AS n FROM keys k JOIN diagnoses_icd dx ON dx.hadm_id = k.hadm_id GROUP BY k.subject_id),
da AS (SELECT p.subject_id, COUNT(*) AS n FROM {_EMBEDDED_ADMISSIONS} GROUP BY p.subject_id),
di AS (SELECT p.subject_id, COUNT(*) AS n FROM {_EMBEDDED_STAYS} GROUP BY p.subject_id),
dd AS (SELECT p.subject_id, COUNT(*) AS n FROM {_EMBEDDED_DIAGNOSES} GROUP BY p.subject_id),
r AS (
    SELECT s.subject_id,
           COALESCE(ta.n, 0) AS table_admissions, COALESCE(ti.n, 0) AS table_icustays,
           COALESCE(td.n, 0) AS table_diagnoses, COALESCE(da.n, 0) AS document_admissions,
           COALESCE(di.n, 0) AS document_icustays, COALESCE(dd.n, 0) AS document_diagnoses,
           FALSE AS document_missing
    FROM (SELECT DISTINCT subject_id FROM patients) s
    LEFT JOIN ta USING (subject_id) LEFT JOIN ti USING (subject_id) LEFT JOIN td USING (subject_id)
    LEFT JOIN da USING (subject_id) LEFT JOIN di USING (subject_id) LEFT JOIN dd USING (subject_id)
)
SELECT *, NOT document_missing AND table_admissions = document_admissions
          AND table_icustays = document_icustays AND table_diagnoses = document_diagnoses AS passed
FROM r
"""

CHECK_REQUIRED_FIELDS_SQL = """
WITH patient AS (SELECT body AS obj FROM patient_json),
admission AS (SELECT unnest(json_extract(obj, '$.admissions[*]')) AS obj FROM patient),
icustay AS (SELECT unnest(json_extract(obj, '$.icustays[*]')) AS obj FROM admission),
diagnosis AS (SELECT unnest(json_extract(obj, '$.diagnoses_icd[*]')) AS obj FROM admission),
note AS (SELECT body AS obj FROM note_json),
required(level, field) AS (VALUES
    ('patient', 'subject_id'), ('patient', 'gender'), ('patient', 'dob'), ('patient', 'admissions'),
    ('admission', 'hadm_id'), ('admission', 'admittime'), ('admission', 'dischtime'),
    ('admission', 'diagnosis'), ('admission', 'icustays'), ('admission', 'diagnoses_icd'),
    ('icustay', 'icustay_id'), ('icustay', 'intime'), ('icustay', 'outtime'), ('icustay', 'los'),
    ('diagnosis', 'icd9_code'), ('diagnosis', 'short_title'), ('diagnosis', 'long_title'),
    ('note', 'subject_id'), ('note', 'hadm_id'), ('note', 'chartdate'), ('note', 'category'), ('note', 'text')
),
objects AS (
    SELECT 'patient' AS level, json_keys(obj) AS k FROM patient
    UNION ALL SELECT 'admission', json_keys(obj) FROM admission WHERE json_type(obj) = 'OBJECT'
    UNION ALL SELECT 'icustay', json_keys(obj) FROM icustay WHERE json_type(obj) = 'OBJECT'
    UNION ALL SELECT 'diagnosis', json_keys(obj) FROM diagnosis WHERE json_type(obj) = 'OBJECT'
    UNION ALL SELECT 'note', json_keys(obj) FROM note
)
SELECT r.level, r.field,
       (SELECT COUNT(*) FROM objects o WHERE o.level = r.level AND NOT list_contains(o.k, r.field)) AS missing
FROM required r
"""

RECONCILE_NULLS_SQL = f"""
WITH t(pair, table_nulls) AS (
    SELECT 'patients.dod', (SELECT COUNT(*) FROM patients WHERE dod IS NULL)
    UNION ALL SELECT 'patients.dod_hosp', (SELECT COUNT(*) FROM patients WHERE dod_hosp IS NULL)
    UNION ALL SELECT 'admissions.deathtime', (SELECT COUNT(*) FROM admissions WHERE deathtime IS NULL)
    UNION ALL SELECT 'icustays.outtime', (SELECT COUNT(*) FROM icustays WHERE outtime IS NULL)
    UNION ALL SELECT 'noteevents.chartdate', (SELECT COUNT(*) FROM noteevents WHERE chartdate IS NULL)
    UNION ALL SELECT 'diagnoses_icd.icd9_code', (SELECT COUNT(*) FROM diagnoses_icd WHERE icd9_code IS NULL)
), d(pair, document_nulls) AS (
    SELECT 'patients.dod', (SELECT COUNT(*) FROM patients WHERE dod IS NULL)
    UNION ALL SELECT 'patients.dod_hosp', (SELECT COUNT(*) FROM patients WHERE dod_hosp IS NULL)
    UNION ALL SELECT 'admissions.deathtime', (SELECT COUNT(*) FROM {_EMBEDDED_ADMISSIONS} WHERE a.deathtime IS NULL)
    UNION ALL SELECT 'icustays.outtime', (SELECT COUNT(*) FROM {_EMBEDDED_STAYS} WHERE i.outtime IS NULL)
    UNION ALL SELECT 'noteevents.chartdate', (SELECT COUNT(*) FROM noteevents WHERE chartdate IS NULL)
    UNION ALL SELECT 'diagnoses_icd.icd9_code', (SELECT COUNT(*) FROM {_EMBEDDED_DIAGNOSES} WHERE d.long_title IS NULL)
)
SELECT pair, table_nulls, document_nulls, table_nulls = document_nulls AS passed FROM t JOIN d USING (pair)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'admission_patient' AS edge, COUNT(*) AS orphans FROM admissions c
    WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = c.subject_id)
UNION ALL SELECT 'icustay_admission', COUNT(*) FROM icustays c
    WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = c.hadm_id)
UNION ALL SELECT 'diagnosis_admission', COUNT(*) FROM diagnoses_icd c
    WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = c.hadm_id)
UNION ALL SELECT 'note_patient', COUNT(*) FROM noteevents c
    WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = c.subject_id)
UNION ALL SELECT 'note_admission', COUNT(*) FROM noteevents c
    WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = c.hadm_id)
"""


def _constraint_rules() -> str:
    parts = []
    for table, schema in schemas.TABLE_SCHEMAS.items():
        parts.append(
            f"SELECT '{table}', 'primary_key', 'row_id', COUNT(*) FROM {table} x WHERE row_id IS NULL "
            f"OR (SELECT COUNT(*) FROM {table} y WHERE y.row_id = x.row_id) > 1"
        )
        if table in schemas.UNIQUE_COLUMNS:
            col = schemas.UNIQUE_COLUMNS[table]
            parts.append(
                f"SELECT '{table}', 'unique', '{col}', COUNT(*) FROM {table} x WHERE {col} IS NOT NULL "
                f"AND (SELECT COUNT(*) FROM {table} y WHERE y.{col} = x.{col}) > 1"
            )
        for col in schemas.REQUIRED_COLUMNS[table]:
            parts.append(f"SELECT '{table}', 'not_null', '{col}', COUNT(*) FROM {table} WHERE {col} IS NULL")
        for field in schema.fields:
            limit = schemas.text_length_limit(field.name)
            if field.dataType == schemas.TEXT and limit is not None:
                parts.append(
                    f"SELECT '{table}', 'length', '{field.name}', COUNT(*) FROM {table} "
                    f"WHERE length({field.name}) > {limit}"
                )
    for child, col, parent, parent_col in schemas.FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', 'foreign_key', '{col}', COUNT(*) FROM {child} c WHERE c.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_col} = c.{col})"
        )
    return "\nUNION ALL ".join(parts)


CHECK_CONSTRAINTS_SQL = f"""
SELECT * FROM ({_constraint_rules()}) AS r(table_name, rule, column_name, violations)
"""

SAMPLE_PATIENTS_SQL = """
SELECT * FROM patients
ORDER BY md5(CAST(subject_id AS VARCHAR) || ':0'), subject_id
LIMIT 100
"""

DOCUMENT_SHAPE_SQL = """
SELECT doc_id,
       TRY_CAST(json_extract_string(body, '$.subject_id') AS BIGINT) AS subject_id,
       COALESCE(json_array_length(body, '$.admissions'), 0) AS admissions,
       (SELECT COALESCE(SUM(COALESCE(json_array_length(e, '$.icustays'), 0)), 0)
          FROM (SELECT unnest(json_extract(body, '$.admissions[*]')) AS e)) AS icustays,
       (SELECT COALESCE(SUM(COALESCE(json_array_length(e, '$.diagnoses_icd'), 0)), 0)
          FROM (SELECT unnest(json_extract(body, '$.admissions[*]')) AS e)) AS diagnoses,
       COALESCE(json_array_length(body, '$.noteevents'), 0) AS notes
FROM patient_json
"""

EMBEDDING_PROFILE_SQL = f"""
WITH t AS (
    SELECT (SELECT COUNT(*) FROM patients) AS patients,
           (SELECT COUNT(*) FROM {_EMBEDDED_ADMISSIONS}) AS total_admissions,
           (SELECT COUNT(*) FROM {_EMBEDDED_STAYS}) AS total_icustays,
           (SELECT COUNT(*) FROM {_EMBEDDED_DIAGNOSES}) AS total_diagnoses,
           (SELECT COALESCE(MAX(n), 0) FROM (
               SELECT COUNT(dx.hadm_id) AS n
               FROM {_EMBEDDED_ADMISSIONS} LEFT JOIN diagnoses_icd dx ON dx.hadm_id = a.hadm_id
               GROUP BY p.row_id, a.row_id)) AS max_diagnoses_per_admission
)
SELECT patients, total_admissions, total_icustays, total_diagnoses,
       CASE WHEN patients > 0 THEN total_admissions / patients END AS avg_admissions_per_patient,
       CASE WHEN total_admissions > 0 THEN total_icustays / total_admissions END AS avg_icustays_per_admission,
       CASE WHEN total_admissions > 0 THEN total_diagnoses / total_admissions END AS avg_diagnoses_per_admission,
       max_diagnoses_per_admission
FROM t
"""

# The migration report: every check mapped to (check, item, table_value, document_value, passed);
# nesting lists its failing patients, three count kinds each.
VALIDATE_MIGRATION_SQL = f"""
SELECT 'counts' AS "check", entity AS item, table_count AS table_value, document_count AS document_value, passed
FROM ({RECONCILE_COUNTS_SQL})
UNION ALL
SELECT 'required', level || '.' || field, missing, 0, missing = 0 FROM ({CHECK_REQUIRED_FIELDS_SQL})
UNION ALL
SELECT 'nesting', CAST(subject_id AS VARCHAR) || ':' || k.kind,
       CASE k.kind WHEN 'admissions' THEN table_admissions WHEN 'icustays' THEN table_icustays ELSE table_diagnoses END,
       CASE k.kind WHEN 'admissions' THEN document_admissions WHEN 'icustays' THEN document_icustays
            ELSE document_diagnoses END,
       NOT document_missing AND
       CASE k.kind WHEN 'admissions' THEN table_admissions = document_admissions
                   WHEN 'icustays' THEN table_icustays = document_icustays
                   ELSE table_diagnoses = document_diagnoses END
FROM ({RECONCILE_NESTING_SQL}) n, (VALUES ('admissions'), ('icustays'), ('diagnoses')) AS k(kind)
WHERE NOT n.passed
UNION ALL
SELECT 'nulls', pair, table_nulls, document_nulls, passed FROM ({RECONCILE_NULLS_SQL})
UNION ALL
SELECT 'foreign_keys', edge, orphans, 0, orphans = 0 FROM ({CHECK_FOREIGN_KEYS_SQL})
"""
