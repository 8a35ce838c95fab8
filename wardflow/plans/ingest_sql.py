"""Reference SQL for the note edit, the example rows and document appends."""

from wardflow.operators.flatten_sql import FLATTEN_NOTE_RECORDS_SQL
from wardflow.plans.ingest import SEED_NOTE_TEXT

UPDATE_NOTE_TEXT_SQL = f"""
SELECT row_id, subject_id, hadm_id, chartdate, charttime, storetime, category, description, cgid, iserror,
       CASE WHEN row_id = 2 AND category = 'Radiology' THEN '{SEED_NOTE_TEXT}' ELSE text END AS text
FROM noteevents
"""

SEED_QUERY_ROWS_SQL = """
SELECT 'patients' AS table_name,
       CASE WHEN EXISTS (SELECT 1 FROM patients WHERE row_id = 99999 OR subject_id = 99999)
            THEN 'refused' ELSE 'appended' END AS status
UNION ALL SELECT 'admissions',
       CASE WHEN EXISTS (SELECT 1 FROM admissions WHERE row_id = 99999 OR hadm_id = 199999)
            THEN 'refused' ELSE 'appended' END
UNION ALL SELECT 'icustays',
       CASE WHEN EXISTS (SELECT 1 FROM icustays WHERE row_id = 99999 OR icustay_id = 299999)
            THEN 'refused' ELSE 'appended' END
UNION ALL SELECT 'diagnoses_icd',
       CASE WHEN EXISTS (SELECT 1 FROM diagnoses_icd WHERE row_id = 99999) THEN 'refused' ELSE 'appended' END
UNION ALL SELECT 'noteevents',
       CASE WHEN EXISTS (SELECT 1 FROM noteevents WHERE row_id = 99999) THEN 'refused' ELSE 'appended' END
"""

APPEND_INCOMING_DOCUMENTS_SQL = """
WITH r AS (
    SELECT doc_id,
           CASE WHEN json_type(body, '$.subject_id') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(body, '$.subject_id') AS BIGINT) END AS subject_id
    FROM patient_json
), first_seen AS (
    SELECT subject_id, MIN(doc_id) AS first_doc FROM r WHERE subject_id IS NOT NULL GROUP BY subject_id
)
SELECT r.doc_id, r.subject_id,
       CASE WHEN r.subject_id IS NULL
              OR r.subject_id IN (SELECT subject_id FROM patients)
              OR r.doc_id <> f.first_doc
            THEN 'duplicate' ELSE 'inserted' END AS status
FROM r LEFT JOIN first_seen f ON f.subject_id = r.subject_id
"""


def _int_field(obj: str, field: str) -> str:
    """An integer JSON field as BIGINT; NULL when absent, null or not an integer number."""
    return (
        f"CASE WHEN json_type({obj}, '$.{field}') IN ('UBIGINT', 'BIGINT') "
        f"THEN CAST(json_extract_string({obj}, '$.{field}') AS BIGINT) END"
    )


def _screening(check_existing: bool) -> str:
    """CTEs judging every incoming record: pat_ok (patients), adm_ok (admissions), stay_ok (stays), dx_ok (diagnoses)."""

    def absent(table: str, key: str, alias: str) -> str:
        if not check_existing:
            return ""
        return f" AND NOT EXISTS (SELECT 1 FROM {table} x WHERE x.{key} = {alias}.{key})"

    return f"""
pr AS (SELECT doc_id, {_int_field('body', 'subject_id')} AS subject_id, body FROM patient_json),
pk AS (SELECT subject_id, COUNT(*) AS copies FROM pr WHERE subject_id IS NOT NULL GROUP BY subject_id),
pat_ok AS (
    SELECT pr.doc_id, pr.subject_id,
           COALESCE(pr.subject_id IS NOT NULL AND pk.copies = 1{absent('patients', 'subject_id', 'pr')}, FALSE) AS ok
    FROM pr LEFT JOIN pk ON pk.subject_id = pr.subject_id
),
ae AS (
    SELECT doc_id, unnest(json_extract(body, '$.admissions[*]')) AS a,
           generate_subscripts(json_extract(body, '$.admissions[*]'), 1) AS adm_pos
    FROM pr
),
ar AS (SELECT doc_id, adm_pos, {_int_field('a', 'hadm_id')} AS hadm_id, a FROM ae WHERE json_type(a) = 'OBJECT'),
ak AS (SELECT hadm_id, COUNT(*) AS copies FROM ar WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
adm_ok AS (
    SELECT ar.doc_id, ar.adm_pos, ar.hadm_id, ar.a,
           COALESCE(ar.hadm_id IS NOT NULL AND ak.copies = 1{absent('admissions', 'hadm_id', 'ar')} AND pat_ok.ok, FALSE) AS ok
    FROM ar LEFT JOIN ak ON ak.hadm_id = ar.hadm_id JOIN pat_ok ON pat_ok.doc_id = ar.doc_id
),
se AS (SELECT doc_id, adm_pos, unnest(json_extract(a, '$.icustays[*]')) AS s FROM adm_ok),
sr AS (SELECT doc_id, adm_pos, {_int_field('s', 'icustay_id')} AS icustay_id FROM se WHERE json_type(s) = 'OBJECT'),
sk AS (SELECT icustay_id, COUNT(*) AS copies FROM sr WHERE icustay_id IS NOT NULL GROUP BY icustay_id),
stay_ok AS (
    SELECT sr.doc_id, sr.icustay_id,
           COALESCE(sr.icustay_id IS NOT NULL AND sk.copies = 1{absent('icustays', 'icustay_id', 'sr')} AND adm_ok.ok, FALSE) AS ok
    FROM sr LEFT JOIN sk ON sk.icustay_id = sr.icustay_id
    JOIN adm_ok ON adm_ok.doc_id = sr.doc_id AND adm_ok.adm_pos = sr.adm_pos
),
de AS (SELECT doc_id, adm_pos, unnest(json_extract(a, '$.diagnoses_icd[*]')) AS d FROM adm_ok),
dx_ok AS (
    SELECT de.doc_id, adm_ok.ok FROM de JOIN adm_ok ON adm_ok.doc_id = de.doc_id AND adm_ok.adm_pos = de.adm_pos
    WHERE json_type(de.d) = 'OBJECT'
)"""


LOAD_JSON_RECORDS_SQL = f"""
WITH {_screening(check_existing=False)},
nr AS (SELECT doc_id, {_int_field('body', 'subject_id')} AS subject_id, {_int_field('body', 'hadm_id')} AS hadm_id FROM note_json),
note_ok AS (
    SELECT COALESCE(
               nr.subject_id IN (SELECT subject_id FROM pat_ok WHERE ok)
               AND (nr.hadm_id IS NULL OR nr.hadm_id IN (SELECT hadm_id FROM adm_ok WHERE ok)), FALSE) AS ok
    FROM nr
)
SELECT 'patients' AS table_name, COUNT_IF(ok) AS rows_written, COUNT_IF(NOT ok) AS rows_rejected FROM pat_ok
UNION ALL SELECT 'admissions', COUNT_IF(ok), COUNT_IF(NOT ok) FROM adm_ok
UNION ALL SELECT 'icustays', COUNT_IF(ok), COUNT_IF(NOT ok) FROM stay_ok
UNION ALL SELECT 'diagnoses_icd', COUNT_IF(ok), COUNT_IF(NOT ok) FROM dx_ok
UNION ALL SELECT 'noteevents', COUNT_IF(ok), COUNT_IF(NOT ok) FROM note_ok
"""

APPEND_INCOMING_PATIENTS_SQL = f"""
WITH {_screening(check_existing=True)}
SELECT 'patients' AS table_name, COUNT_IF(ok) AS appended, COUNT_IF(NOT ok) AS refused FROM pat_ok
UNION ALL SELECT 'admissions', COUNT_IF(ok), COUNT_IF(NOT ok) FROM adm_ok
UNION ALL SELECT 'icustays', COUNT_IF(ok), COUNT_IF(NOT ok) FROM stay_ok
UNION ALL SELECT 'diagnoses_icd', COUNT_IF(ok), COUNT_IF(NOT ok) FROM dx_ok
"""


# The note table followed, when no row breaks a rule, by the whole incoming batch.
APPEND_NOTE_ROWS_SQL = f"""
WITH batch AS (
    SELECT (SELECT MAX(row_id) FROM noteevents) + f.row_id AS row_id, f.subject_id, f.hadm_id, f.chartdate,
           f.charttime, f.storetime, f.category, f.description, f.cgid, f.iserror, f.text
    FROM ({FLATTEN_NOTE_RECORDS_SQL}) f
), bad AS (
    SELECT COUNT(*) AS n FROM batch b
    WHERE b.subject_id IS NULL OR b.hadm_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = b.subject_id)
       OR NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = b.hadm_id)
       OR length(b.category) > 50 OR length(b.description) > 255
)
SELECT * FROM noteevents
UNION ALL
SELECT * FROM batch WHERE (SELECT n FROM bad) = 0
"""
