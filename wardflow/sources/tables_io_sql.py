"""Reference SQL for creating and clearing the tables of a store."""

from wardflow import schemas


def _declared_columns() -> str:
    rows = []
    for table in schemas.TABLE_SCHEMAS:
        for position, field in enumerate(schemas.declared_schema(table).fields, start=1):
            nullable = "TRUE" if field.nullable else "FALSE"
            rows.append(f"('{table}', {position}, '{field.name}', '{field.dataType.simpleString()}', {nullable})")
    return ",\n    ".join(rows)


# The declared column list of the six tables, one row per column.
CREATE_TABLES_SQL = f"""
SELECT * FROM (VALUES
    {_declared_columns()}
) AS c(table_name, position, column_name, data_type, nullable)
"""

CLEAR_TABLES_SQL = """
SELECT 'patients' AS table_name, CAST(0 AS BIGINT) AS rows
UNION ALL SELECT 'admissions', 0
UNION ALL SELECT 'icustays', 0
UNION ALL SELECT 'noteevents', 0
UNION ALL SELECT 'diagnoses_icd', 0
UNION ALL SELECT 'd_icd_diagnoses', (SELECT COUNT(*) FROM d_icd_diagnoses)
"""
