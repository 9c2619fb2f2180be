"""DuckDB reference queries for the final state of the incremental update jobs."""

from remitwatch.plans.shared_sql import CLEAN_LOGS

_TRANSFER_UNION_CTE = """
both_tables AS (
    SELECT 'transfers' AS source_table, row_id, NULL::DATE AS batch_date,
           event_time, user_id, recipient_id, amount, currency, is_fraud
    FROM clean_transfers
    UNION ALL
    SELECT 'new_transfers', row_id, batch_date, event_time, user_id, recipient_id, amount, currency, NULL
    FROM clean_batch
)"""

MERGE_BATCHES_INTO_HISTORY = f"""
WITH {CLEAN_LOGS}, {_TRANSFER_UNION_CTE}
SELECT * FROM both_tables
QUALIFY rank() OVER (
    PARTITION BY event_time, user_id, recipient_id, amount, currency ORDER BY batch_date NULLS FIRST
) = 1
"""

UPSERT_SENDER_PROFILES = f"""
WITH {CLEAN_LOGS}, {_TRANSFER_UNION_CTE}
SELECT user_id, count(*) AS sender_p2p_count, avg(amount) AS sender_p2p_mean, sum(amount) AS sender_p2p_sum,
       coalesce(stddev_samp(amount), 0) AS sender_p2p_std,
       count(DISTINCT recipient_id) AS sender_unique_recipients, max(batch_date) AS last_batch_date
FROM both_tables GROUP BY ALL
"""
