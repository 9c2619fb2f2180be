"""DuckDB SQL queries for the feature tables."""

from remitwatch.operators.inputs import MODEL_FEATURES
from remitwatch.plans.shared_sql import (
    CLEAN_LOGS,
    CSV_RECORDS,
    FEATURES,
    PERIOD_FEATURES,
    PERIODS,
)

_FEATURE_COLUMNS = ", ".join(MODEL_FEATURES)

SNAPSHOT_FEATURES = f"""
WITH {CLEAN_LOGS}, {PERIODS},
described AS (SELECT *, period_start AS history_end FROM transfers_by_period WHERE period = 'test'),
{FEATURES}
SELECT row_id, {_FEATURE_COLUMNS}, is_fraud FROM features
"""

TRAINING_FEATURE_SETS = f"""
WITH {CLEAN_LOGS}, {PERIOD_FEATURES}
SELECT row_id, period, {_FEATURE_COLUMNS}, is_fraud FROM features
"""

TRAINING_FEATURES_FROM_FILES = f"""
WITH {CSV_RECORDS},
clean_transfers AS (FROM transfer_records), clean_payments AS (FROM payment_records),
{PERIOD_FEATURES}
SELECT file_name, line_no, period, {_FEATURE_COLUMNS}, is_fraud FROM features
"""

BATCH_FEATURES = f"""
WITH {CLEAN_LOGS},
described AS (SELECT *, min(event_time) OVER () AS history_end FROM clean_batch),
{FEATURES}
SELECT row_id, event_time, {_FEATURE_COLUMNS} FROM features
"""

BATCH_FILE_FEATURES = f"""
WITH {CLEAN_LOGS}, {CSV_RECORDS},
described AS (
    SELECT *, min(event_time) OVER (PARTITION BY file_name) AS history_end FROM batch_records
    WHERE file_name NOT IN (SELECT file_name FROM records WHERE source_table = 'batch_csv' AND reason IS NOT NULL)
    QUALIFY history_end > (SELECT min(event_time) FROM clean_transfers)
        AND history_end > (SELECT min(event_time) FROM clean_payments)
), {FEATURES}
SELECT file_name, line_no, history_end AS batch_start, {_FEATURE_COLUMNS} FROM features
"""

MONTHLY_BACKFILL_FEATURES = f"""
WITH {CLEAN_LOGS},
described AS (SELECT *, date_trunc('month', event_time)::TIMESTAMP AS history_end FROM clean_transfers),
{FEATURES}
SELECT row_id, history_end::DATE AS snapshot_month, {_FEATURE_COLUMNS}, is_fraud FROM features
"""

POINT_IN_TIME_FEATURES = f"""
WITH {CLEAN_LOGS},
described AS (SELECT *, event_time AS history_end FROM clean_transfers),
{FEATURES}
SELECT row_id, event_time, {_FEATURE_COLUMNS}, is_fraud FROM features
"""

_WINDOW_CONDITION = (
    "h.event_time >= t.event_time - INTERVAL 720 HOURS AND h.event_time < t.event_time"
)

TRAILING_WINDOW_FEATURES = f"""
WITH {CLEAN_LOGS},
sent AS (
    SELECT t.row_id, count(h.amount) AS sender_count, coalesce(sum(h.amount), 0) AS sender_sum,
           count(*) FILTER (h.recipient_id = t.recipient_id) AS pair_count
    FROM clean_transfers t LEFT JOIN clean_transfers h ON h.user_id = t.user_id AND {_WINDOW_CONDITION}
    GROUP BY ALL
), received AS (
    SELECT t.row_id, count(h.amount) AS recipient_count, coalesce(sum(h.amount), 0) AS recipient_sum
    FROM clean_transfers t LEFT JOIN clean_transfers h ON h.recipient_id = t.recipient_id AND {_WINDOW_CONDITION}
    GROUP BY ALL
), paid AS (
    SELECT t.row_id, count(h.amount) AS payment_count,
           count(*) FILTER (transaction_successful = 0) AS failed_payment_count
    FROM clean_transfers t LEFT JOIN clean_payments h ON h.user_id = t.user_id AND {_WINDOW_CONDITION}
    GROUP BY ALL
)
SELECT row_id, sender_count, sender_sum, recipient_count, recipient_sum, pair_count,
       payment_count, failed_payment_count
FROM sent JOIN received USING (row_id) JOIN paid USING (row_id)
"""
