"""DuckDB SQL queries for the monitoring jobs."""

from remitwatch.plans.shared_sql import SCORES

ALERT_SUMMARY = f"""
WITH {SCORES}
SELECT model_name, event_time::DATE AS event_date, count(*) AS scored_rows,
       count(*) FILTER (alert) AS alerts, avg(alert::INT) AS alert_rate
FROM scores GROUP BY ALL
"""

DAILY_REVIEW_QUEUE = f"""
WITH {SCORES},
alerts AS (
    SELECT DISTINCT model_name, event_time::DATE AS event_date, transfer_id, score
    FROM scores WHERE alert AND event_time IS NOT NULL
)
SELECT model_name, event_date,
       (row_number() OVER (PARTITION BY model_name, event_date ORDER BY score DESC, transfer_id))::INT
           AS queue_position,
       transfer_id, score, count(*) OVER (PARTITION BY model_name, event_date) AS alerts_that_day
FROM alerts QUALIFY queue_position <= 20
"""

WEEKLY_MODEL_QUALITY = f"""
WITH {SCORES},
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM (SELECT *, date_trunc('week', event_time)::DATE AS week_start FROM labelled WHERE event_time IS NOT NULL)
    WINDOW rising AS (PARTITION BY model_name, week_start ORDER BY score)
)
SELECT model_name, week_start, count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
       count(*) FILTER (alert) AS alerts, coalesce(avg(is_fraud) FILTER (alert), 0) AS precision,
       coalesce(avg(alert::INT) FILTER (is_fraud = 1), 0) AS recall,
       (avg(middle_rank) FILTER (is_fraud = 1) - (fraud_count + 1) / 2) / nullif(row_count - fraud_count, 0)
           AS roc_auc
FROM ranked GROUP BY model_name, week_start
"""

CAUGHT_AMOUNT_BY_CURRENCY = f"""
WITH {SCORES}
SELECT model_name, holdout, currency, count(*) AS row_count,
       coalesce(sum(abs(amount)) FILTER (is_fraud = 1 AND alert), 0) AS caught_amount,
       coalesce(sum(abs(amount)) FILTER (is_fraud = 1 AND NOT alert), 0) AS missed_amount,
       coalesce(sum(abs(amount)) FILTER (is_fraud = 0 AND alert), 0) AS false_alert_amount,
       coalesce(caught_amount / nullif(caught_amount + missed_amount, 0), 0) AS amount_recall
FROM labelled WHERE currency IS NOT NULL AND isfinite(amount) GROUP BY model_name, holdout, currency
"""

MODEL_DISAGREEMENT = f"""
WITH {SCORES}, verdicts AS (SELECT DISTINCT transfer_id, model_name, is_fraud, alert FROM labelled)
SELECT a.model_name AS model_a, b.model_name AS model_b, is_fraud,
       count(*) FILTER (a.alert AND b.alert) AS both_alert,
       count(*) FILTER (a.alert AND NOT b.alert) AS only_a,
       count(*) FILTER (NOT a.alert AND b.alert) AS only_b,
       count(*) FILTER (NOT a.alert AND NOT b.alert) AS neither
FROM verdicts a JOIN verdicts b USING (transfer_id, is_fraud) WHERE a.model_name < b.model_name GROUP BY ALL
"""

EXPORT_PREDICTIONS = f"""
WITH {SCORES}
SELECT transfer_id, model_name, event_time, amount, currency, score AS fraud_score, alert::INT AS is_fraud_pred
FROM scores
"""
