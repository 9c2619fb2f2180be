"""DuckDB SQL queries for the ingestion jobs."""

from remitwatch.plans.shared_sql import CSV_RECORDS

_FILE_CHECK_CTES = """
first_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY source_table, file_name ORDER BY line_no) <= 1000
), file_checks AS (
    SELECT source_table, file_name, lacking, count(line_no) AS checked_records, count(reason) AS bad_records,
           min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line
    FROM headers LEFT JOIN first_records USING (source_table, file_name) GROUP BY ALL
)"""

INGEST_TRANSFER_FILES = f"WITH {CSV_RECORDS} SELECT * FROM transfer_records"

INGEST_PAYMENT_FILES = f"WITH {CSV_RECORDS} SELECT * FROM payment_records"

INGEST_BATCH_FILES = f"WITH {CSV_RECORDS} SELECT * FROM batch_records"

REJECTED_CSV_LINES = f"""
WITH {CSV_RECORDS}
SELECT source_table, file_name, line_no, reason FROM records WHERE reason IS NOT NULL
"""

MISSING_CELL_REPORT = f"""
WITH {CSV_RECORDS}
SELECT source_table, file_name, name AS column_name,
       count(cell) AS cell_count, count(*) FILTER (is_missing) AS missing_count
FROM (SELECT DISTINCT source_table, file_name, unnest(names) AS name FROM headers)
LEFT JOIN named_cells USING (source_table, file_name, name)
WHERE name <> '' AND NOT starts_with(name, 'Unnamed:')
GROUP BY ALL
"""

VALIDATE_TRAINING_INPUTS = f"""
WITH {CSV_RECORDS}, {_FILE_CHECK_CTES}
SELECT source_table, file_name, coalesce(array_to_string(lacking, ','), '') AS missing_columns,
       checked_records, bad_records, len(lacking) = 0 AND bad_records = 0 AS passed
FROM file_checks WHERE source_table <> 'batch_csv'
"""

VALIDATE_SCORING_INPUTS = f"""
WITH {CSV_RECORDS}, {_FILE_CHECK_CTES}
SELECT file_name, checked_records, bad_records, first_bad_line,
       CASE
           WHEN NOT EXISTS (FROM transfers) OR NOT EXISTS (FROM payments) THEN 'no_history'
           WHEN len(lacking) > 0 THEN 'bad_header'
           WHEN checked_records = 0 THEN 'empty'
           WHEN bad_records > 0 THEN 'bad_records'
           ELSE 'ok'
       END AS status
FROM file_checks WHERE source_table = 'batch_csv'
"""
