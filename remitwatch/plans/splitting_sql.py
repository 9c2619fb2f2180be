"""DuckDB reference queries for the splitting jobs."""

from remitwatch.plans.shared_sql import CLEAN_LOGS, PERIODS

# The order of tied timestamps is unspecified, so only the count of strictly earlier rows is deterministic.
EARLIER_ROWS = f"""
WITH {CLEAN_LOGS}
SELECT row_id, event_time, rank() OVER (ORDER BY event_time) - 1 AS earlier_rows FROM clean_transfers
"""

TIME_CUT_POINTS = f"WITH {CLEAN_LOGS}, {PERIODS} SELECT * FROM cuts"

TRANSFER_PERIODS = f"""
WITH {CLEAN_LOGS}, {PERIODS}
SELECT row_id, event_time, is_fraud, period FROM transfers_by_period
"""

ALIGNED_PAYMENT_PERIODS = f"""
WITH {CLEAN_LOGS}, {PERIODS}
SELECT p.*, period FROM clean_payments p JOIN periods ON event_time >= period_start AND event_time < period_end
"""

PERIOD_EXTENTS = f"""
WITH {CLEAN_LOGS}, {PERIODS},
logged AS (
    SELECT 'transfers' AS source_table, event_time, is_fraud FROM clean_transfers
    UNION ALL SELECT 'payments', event_time, NULL FROM clean_payments
), placed AS (
    SELECT *, event_time >= period_start AND event_time < period_end AS inside
    FROM (SELECT *, unnest(['transfers', 'payments']) AS source_table FROM periods)
    LEFT JOIN logged USING (source_table)
)
SELECT source_table, period, count(*) FILTER (inside) AS row_count,
       min(event_time) FILTER (inside) AS first_time, max(event_time) FILTER (inside) AS last_time,
       count(*) FILTER (event_time < period_start) AS history_rows,
       CASE WHEN source_table = 'transfers' THEN count(*) FILTER (inside AND is_fraud = 1) END AS fraud_count
FROM placed GROUP BY source_table, period
"""

_LOG_UNION_CTE = """
logged AS (
    SELECT 'transfers' AS source_table, event_time, user_id, recipient_id AS counterparty_id, amount
    FROM clean_transfers
    UNION ALL SELECT 'payments', event_time, user_id, merchant_id, amount FROM clean_payments
)"""

PERIOD_HISTORIES = f"""
WITH {CLEAN_LOGS}, {PERIODS}, {_LOG_UNION_CTE}
SELECT source_table, period, count(*) AS history_rows, count(DISTINCT user_id) AS users,
       max(event_time) AS last_time
FROM logged JOIN periods ON event_time < period_start GROUP BY ALL
"""

HISTORY_BEFORE_BATCH = f"""
WITH {CLEAN_LOGS}, {_LOG_UNION_CTE}
SELECT * FROM logged WHERE event_time < (SELECT min(event_time) FROM clean_batch)
"""
