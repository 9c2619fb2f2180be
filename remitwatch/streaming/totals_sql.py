"""DuckDB reference queries for the final state of the streaming aggregates."""

from remitwatch.plans.shared_sql import CLEAN_LOGS, IS_PROBABILITY

STREAM_RECIPIENT_PROFILES = f"""
WITH {CLEAN_LOGS}
SELECT recipient_id, count(*) AS recipient_p2p_count, avg(amount) AS recipient_p2p_mean,
       sum(amount) AS recipient_p2p_sum, coalesce(stddev_samp(amount), 0) AS recipient_p2p_std,
       count(DISTINCT user_id) AS recipient_unique_senders, max(event_time) AS last_time
FROM clean_transfers GROUP BY ALL
"""

STREAM_PAIR_COUNTS = f"""
WITH {CLEAN_LOGS}
SELECT user_id, recipient_id, count(*) AS pairs_p2p_count,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM clean_transfers GROUP BY ALL
"""

STREAM_DAILY_USER_ACTIVITY = f"""
WITH {CLEAN_LOGS},
sent AS (
    SELECT user_id, event_time::DATE AS event_date, count(*) AS n, sum(amount) AS total
    FROM clean_transfers GROUP BY ALL
), paid AS (
    SELECT user_id, event_time::DATE AS event_date, count(*) AS n, sum(amount) AS total,
           count(*) FILTER (transaction_successful = 1) AS successes
    FROM clean_payments GROUP BY ALL
)
SELECT user_id, event_date, coalesce(sent.n, 0) AS transfer_count, coalesce(sent.total, 0) AS transfer_sum,
       coalesce(paid.n, 0) AS payment_count, coalesce(paid.total, 0) AS payment_sum,
       coalesce(successes, 0) AS successful_payments
FROM sent FULL JOIN paid USING (user_id, event_date)
"""

STREAM_HOURLY_ALERTS = f"""
SELECT model_name, date_trunc('hour', event_time) AS hour_start, count(usable) AS scored_rows,
       count(*) FILTER (usable >= 0.66::DOUBLE) AS alerts, count(*) - count(usable) AS bad_scores,
       max(usable) AS max_score
FROM (SELECT DISTINCT *, CASE WHEN {IS_PROBABILITY} THEN score END AS usable FROM past_scores)
WHERE event_time IS NOT NULL GROUP BY ALL
"""
