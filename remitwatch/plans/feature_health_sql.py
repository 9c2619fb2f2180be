"""DuckDB SQL queries for the feature health reports."""

from remitwatch.operators.inputs import NUMERIC_FEATURES
from remitwatch.plans.shared_sql import CLEAN_LOGS, FEATURES, PERIOD_FEATURES, PERIODS

_UNPIVOT_FEATURES = f"unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{', '.join(NUMERIC_FEATURES)}]) AS value"

_FEATURE_VALUES_CTES = f"""{CLEAN_LOGS}, {PERIOD_FEATURES},
input_values AS (SELECT period, is_fraud, {_UNPIVOT_FEATURES} FROM features)"""

COLD_START_COVERAGE = f"""
WITH {CLEAN_LOGS}, {PERIOD_FEATURES}
SELECT period, is_fraud, count(*) AS transfer_count,
       count(*) FILTER (sender_p2p_count = 0) AS unseen_sender,
       count(*) FILTER (sender_p2p_count = 1) AS single_history_sender,
       count(*) FILTER (recipient_p2p_count = 0) AS unseen_recipient,
       count(*) FILTER (pairs_p2p_count = 0) AS unseen_pair,
       count(*) FILTER (sender_trans_count = 0) AS no_payments
FROM features GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH {_FEATURE_VALUES_CTES},
statistics AS (
    SELECT feature, period, count(*) AS row_count, avg(value) AS mean_value,
           coalesce(stddev_samp(value), 0) AS std_value, min(value) AS min_value, max(value) AS max_value
    FROM input_values GROUP BY ALL
)
SELECT s.*, (s.mean_value - fit.mean_value) / (fit.std_value + 1e-6) AS mean_shift
FROM statistics s LEFT JOIN statistics fit ON fit.feature = s.feature AND fit.period = 'fit'
"""

FEATURE_SEPARATION = f"""
WITH {_FEATURE_VALUES_CTES},
ranked AS (
    SELECT feature, period, is_fraud, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM input_values WINDOW rising AS (PARTITION BY feature, period ORDER BY floor(1000 * value + 0.5001))
)
SELECT feature, period, count(*) FILTER (is_fraud = 1) AS fraud_count,
       count(*) FILTER (is_fraud = 0) AS legitimate_count,
       (avg(middle_rank) FILTER (is_fraud = 1) - (fraud_count + 1) / 2) / nullif(legitimate_count, 0) AS roc_auc
FROM ranked GROUP BY feature, period
"""

SNAPSHOT_STALENESS = f"""
WITH {CLEAN_LOGS}, {PERIODS},
described AS (
    SELECT *, unnest([period_start, event_time]) AS history_end, unnest([true, false]) AS is_frozen
    FROM transfers_by_period WHERE period = 'test'
), {FEATURES},
compared AS (
    SELECT row_id, is_fraud, feature,
           max(value) FILTER (is_frozen) AS frozen, max(value) FILTER (NOT is_frozen) AS fresh
    FROM (SELECT row_id, is_fraud, is_frozen, {_UNPIVOT_FEATURES} FROM features) GROUP BY ALL
)
SELECT feature, is_fraud, count(*) AS row_count,
       count(*) FILTER (abs(fresh - frozen) > 1e-4 * (1 + abs(fresh))) AS stale_rows,
       avg(abs(fresh - frozen)) AS mean_gap
FROM compared GROUP BY ALL
"""
