"""DuckDB SQL queries for the data quality and leakage checks."""

from remitwatch.plans.shared_sql import CLEAN_LOGS, CSV_RECORDS
from remitwatch.sources.schemas import LOGS, Log

MISSING_VALUE_GATE = "\nUNION ALL\n".join(
    f"""
SELECT '{table}' AS source_table, column_name, row_count, row_count - filled AS missing_count,
       bool_and(filled = row_count) OVER () AS table_passes
FROM (
    SELECT count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM {table})
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))"""
    for table in ("transfers", "payments", "new_transfers")
)


def _build_validation_query(log: Log) -> str:
    when_clauses = [
        f"WHEN {name} IS NULL {'OR isnan(amount)' if name == 'amount' else ''} THEN ['missing_value', '{name}']"
        for name in log.schema.names
    ]
    when_clauses.append("WHEN isinf(amount) THEN ['bad_number', 'amount']")
    if log.flag:
        when_clauses.append(
            f"WHEN {log.flag} NOT IN (0, 1) THEN ['bad_number', '{log.flag}']"
        )
    return f"SELECT '{log.name}' AS source_table, *, CASE {' '.join(when_clauses)} END AS defect FROM {log.name}"


UNCLEAN_ROW_SUMMARY = f"""
SELECT source_table, defect[1] AS reason, defect[2] AS bad_column,
       count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_count
FROM ({" UNION ALL BY NAME ".join(map(_build_validation_query, LOGS))}) WHERE defect IS NOT NULL GROUP BY ALL
"""

LEAKAGE_GUARD = f"""
WITH {CLEAN_LOGS},
starts AS (
    SELECT batch_date, unnest(['transfers', 'payments']) AS history_table, batch_start
    FROM (SELECT batch_date, min(event_time) AS batch_start FROM clean_batch GROUP BY ALL)
), history AS (
    SELECT 'transfers' AS history_table, event_time FROM clean_transfers
    UNION ALL SELECT 'payments', event_time FROM clean_payments
)
SELECT batch_date, history_table, batch_start, max(event_time) AS history_end,
       count(*) FILTER (event_time >= batch_start) AS overlapping_rows,
       coalesce(max(event_time) >= batch_start, false) AS leaks
FROM starts LEFT JOIN history USING (history_table)
GROUP BY batch_date, history_table, batch_start
"""

BATCH_FILE_HISTORY_CHECK = f"""
WITH {CLEAN_LOGS}, {CSV_RECORDS},
sizes AS (
    SELECT *,
           (SELECT count(*) FROM clean_transfers WHERE event_time < batch_start) AS transfer_history_rows,
           (SELECT count(*) FROM clean_payments WHERE event_time < batch_start) AS payment_history_rows
    FROM (SELECT file_name, count(*) AS batch_rows, min(event_time) AS batch_start FROM batch_records GROUP BY ALL)
)
SELECT *, transfer_history_rows > 0 AND payment_history_rows > 0 AS history_available FROM sizes
"""
