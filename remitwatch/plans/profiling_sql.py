"""DuckDB SQL queries for the profiling jobs."""

from remitwatch.plans.shared_sql import CLEAN_LOGS

_PROFILE_CTES = """
senders AS (
    SELECT user_id, count(*) AS sender_p2p_count, avg(amount) AS sender_p2p_mean, sum(amount) AS sender_p2p_sum,
           coalesce(stddev_samp(amount), 0) AS sender_p2p_std,
           count(DISTINCT recipient_id) AS sender_unique_recipients
    FROM clean_transfers GROUP BY ALL
), recipients AS (
    SELECT recipient_id, count(*) AS recipient_p2p_count, avg(amount) AS recipient_p2p_mean,
           sum(amount) AS recipient_p2p_sum, coalesce(stddev_samp(amount), 0) AS recipient_p2p_std,
           count(DISTINCT user_id) AS recipient_unique_senders
    FROM clean_transfers GROUP BY ALL
), payers AS (
    SELECT user_id, count(*) AS sender_trans_count, avg(amount) AS sender_trans_mean,
           sum(amount) AS sender_trans_sum, coalesce(stddev_samp(amount), 0) AS sender_trans_std,
           count(DISTINCT merchant_id) AS sender_unique_merchant,
           avg(transaction_successful) AS trans_success_rate, count(DISTINCT country) AS trans_unique_countries
    FROM clean_payments GROUP BY ALL
)"""

SENDER_PROFILES = f"WITH {CLEAN_LOGS}, {_PROFILE_CTES} SELECT * FROM senders"

RECIPIENT_PROFILES = f"WITH {CLEAN_LOGS}, {_PROFILE_CTES} SELECT * FROM recipients"

PAYMENT_PROFILES = f"WITH {CLEAN_LOGS}, {_PROFILE_CTES} SELECT * FROM payers"

PAIR_COUNTS = f"""
WITH {CLEAN_LOGS}
SELECT user_id, recipient_id, count(*) AS pairs_p2p_count FROM clean_transfers GROUP BY ALL
"""

ACCOUNT_PROFILE_STORE = f"""
WITH {CLEAN_LOGS}, {_PROFILE_CTES},
accounts AS (
    FROM (SELECT * RENAME (user_id AS account_id) FROM senders)
    FULL JOIN (SELECT * RENAME (recipient_id AS account_id) FROM recipients) USING (account_id)
    FULL JOIN (SELECT * RENAME (user_id AS account_id) FROM payers) USING (account_id)
)
SELECT coalesce(COLUMNS(*), 0) FROM accounts
"""

UNUSUAL_AMOUNTS = f"""
WITH {CLEAN_LOGS},
history AS (
    SELECT side, account_id, count(*) AS history_count, avg(amount) AS mean,
           coalesce(stddev_samp(amount), 0) AS std
    FROM (
        SELECT unnest(['sender', 'recipient']) AS side, unnest([user_id, recipient_id]) AS account_id, amount
        FROM clean_transfers WHERE event_time < (SELECT min(event_time) FROM clean_batch)
    ) GROUP BY ALL
), sides AS (
    SELECT row_id, unnest(['sender', 'recipient']) AS side, unnest([user_id, recipient_id]) AS account_id, amount
    FROM clean_batch
)
SELECT row_id, side, account_id, amount, history_count, (amount - mean) / (std + 1e-6) AS z_score,
       coalesce(amount / nullif(mean + 1e-6, 0), 0) AS amount_ratio
FROM sides JOIN history USING (side, account_id) WHERE z_score >= 3
"""

CALENDAR_FRAUD_RATES = f"""
WITH {CLEAN_LOGS}
SELECT month(event_time)::INT AS month, (isodow(event_time) - 1)::INT AS dayofweek,
       hour(event_time)::INT AS hour, (isodow(event_time) > 5)::INT AS is_weekend,
       count(*) AS transfer_count, count(*) FILTER (is_fraud = 1) AS fraud_count, avg(is_fraud) AS fraud_rate
FROM clean_transfers GROUP BY ALL
"""
