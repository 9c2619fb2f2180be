"""DuckDB reference queries for the final output of the new-transfer streams."""

from remitwatch.operators.inputs import MODEL_FEATURES
from remitwatch.plans.shared_sql import CLEAN_LOGS, FEATURES

STREAM_VALIDATED_INGEST = """
WITH checked AS (
    SELECT *,
           CASE
               WHEN row_id IS NULL THEN 'row_id'
               WHEN batch_date IS NULL THEN 'batch_date'
               WHEN event_time IS NULL THEN 'event_time'
               WHEN user_id IS NULL THEN 'user_id'
               WHEN recipient_id IS NULL THEN 'recipient_id'
               WHEN amount IS NULL OR isnan(amount) THEN 'amount'
               WHEN currency IS NULL THEN 'currency'
               WHEN memo IS NULL THEN 'memo'
           END AS missing
    FROM new_transfers
)
SELECT * EXCLUDE (missing),
       CASE WHEN missing IS NOT NULL THEN 'missing_value' WHEN isinf(amount) THEN 'bad_number' ELSE 'accepted' END
           AS status,
       coalesce(missing, CASE WHEN isinf(amount) THEN 'amount' END) AS bad_column
FROM checked
"""

STREAM_TRANSFER_FEATURES = f"""
WITH {CLEAN_LOGS},
described AS (
    SELECT *, (SELECT max(event_time) + INTERVAL 1 MICROSECOND FROM clean_transfers) AS history_end
    FROM clean_batch WHERE event_time > (SELECT max(event_time) FROM clean_transfers)
), {FEATURES}
SELECT row_id, event_time, {", ".join(MODEL_FEATURES)} FROM features
"""
