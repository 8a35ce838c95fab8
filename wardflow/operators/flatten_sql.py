"""Reference SQL for flattening incoming JSON records, using SQL JSON functions.

Array positions come from ``generate_subscripts``, key presence from
``json_keys``, and ids from ``row_number()`` over record then array order.
"""

_ADMISSION_ELEMENTS = """
    SELECT doc_id, TRY_CAST(json_extract_string(body, '$.subject_id') AS BIGINT) AS subject_id,
           unnest(json_extract(body, '$.admissions[*]')) AS a,
           generate_subscripts(json_extract(body, '$.admissions[*]'), 1) AS adm_pos
    FROM patient_json
"""

_DIAGNOSIS_ELEMENTS = f"""
    SELECT doc_id, subject_id, adm_pos, TRY_CAST(json_extract_string(a, '$.hadm_id') AS BIGINT) AS hadm_id,
           unnest(json_extract(a, '$.diagnoses_icd[*]')) AS d,
           generate_subscripts(json_extract(a, '$.diagnoses_icd[*]'), 1) AS dx_pos
    FROM ({_ADMISSION_ELEMENTS}) WHERE json_type(a) = 'OBJECT'
"""

_REPAIRED_DIAGNOSES = f"""
    SELECT e.*, COALESCE(x.icd9_code, e.stripped) AS icd9_code
    FROM (
        SELECT doc_id, subject_id, adm_pos, dx_pos, hadm_id,
               TRY_CAST(json_extract_string(d, '$.seq_num') AS INTEGER) AS seq_num,
               json_extract_string(d, '$.icd9_code') AS raw_code,
               regexp_replace(json_extract_string(d, '$.icd9_code'), '^\\s+|\\s+$', '', 'g') AS stripped
        FROM ({_DIAGNOSIS_ELEMENTS}) WHERE json_type(d) = 'OBJECT'
    ) e LEFT JOIN icd9_crosswalk x ON x.raw_code = e.stripped
"""

NORMALIZE_ICD9_CODES_SQL = f"""
SELECT doc_id, hadm_id, seq_num, raw_code, icd9_code FROM ({_REPAIRED_DIAGNOSES})
"""

FLATTEN_PATIENT_RECORDS_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY doc_id, adm_pos, dx_pos) AS row_id,
       subject_id, hadm_id, seq_num, icd9_code
FROM ({_REPAIRED_DIAGNOSES})
"""


def _note_time(field: str, kind: str) -> str:
    return f"TRY_CAST(replace(json_extract_string(body, '$.{field}'), 'T', ' ') AS {kind}) AS {field}"


FLATTEN_NOTE_RECORDS_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY doc_id) AS row_id,
       TRY_CAST(json_extract_string(body, '$.subject_id') AS BIGINT) AS subject_id,
       TRY_CAST(json_extract_string(body, '$.hadm_id') AS BIGINT) AS hadm_id,
       {_note_time('chartdate', 'DATE')},
       {_note_time('charttime', 'TIMESTAMP')},
       {_note_time('storetime', 'TIMESTAMP')},
       json_extract_string(body, '$.category') AS category,
       json_extract_string(body, '$.description') AS description,
       TRY_CAST(json_extract_string(body, '$.cgid') AS INTEGER) AS cgid,
       CASE WHEN list_contains(json_keys(body), 'iserror')
            THEN TRY_CAST(json_extract_string(body, '$.iserror') AS INTEGER) ELSE 0 END AS iserror,
       CASE WHEN list_contains(json_keys(body), 'text') THEN json_extract_string(body, '$.text') ELSE '' END AS text
FROM note_json
"""
