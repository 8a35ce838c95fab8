"""Reference SQL for writing and dropping the document collections."""

MIGRATE_TO_DOCUMENTS_SQL = """
SELECT 'patients' AS collection, COUNT(*) AS documents FROM patients
UNION ALL SELECT 'noteevents', COUNT(*) FROM noteevents
"""

CLEAR_DOCUMENTS_SQL = """
SELECT 'patients' AS collection, FALSE AS present
UNION ALL SELECT 'noteevents', FALSE
"""
