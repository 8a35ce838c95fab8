"""Reference SQL for the flat note documents."""

NOTE_DOCUMENTS_SQL = """
SELECT subject_id, hadm_id, chartdate, charttime, storetime, category, description, cgid, iserror, text
FROM noteevents
"""
