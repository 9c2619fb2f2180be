"""DuckDB reference queries for the target encoding jobs."""

from remitwatch.plans.shared_sql import CLEAN_LOGS, PERIODS

_CATEGORY_VALUES_CTES = f"""{CLEAN_LOGS}, {PERIODS},
category_values AS (
    SELECT row_id, period, event_time, is_fraud, (row_id % 4 + 4) % 4 AS fold,
           unnest(['user_id', 'recipient_id', 'currency']) AS category,
           unnest([user_id::VARCHAR, recipient_id::VARCHAR, currency]) AS value
    FROM transfers_by_period WHERE period <> 'warmup'
)"""

_PIVOT_ENCODINGS = """
SELECT row_id, period,
       max(rate) FILTER (category = 'user_id') AS user_id_encoded,
       max(rate) FILTER (category = 'recipient_id') AS recipient_id_encoded,
       max(rate) FILTER (category = 'currency') AS currency_encoded
FROM rates GROUP BY ALL"""

OUT_OF_FOLD_TARGET_ENCODING = f"""
WITH {_CATEGORY_VALUES_CTES},
evidence AS (
    SELECT category, value, fold, sum(is_fraud) AS frauds, count(*) AS seen
    FROM category_values WHERE period = 'fit' GROUP BY ALL
), priors AS (
    SELECT r.period, r.fold, coalesce(sum(frauds) / sum(seen), 0) AS prior
    FROM (SELECT DISTINCT period, fold FROM category_values) r
    LEFT JOIN evidence e ON e.category = 'currency' AND (r.period <> 'fit' OR e.fold <> r.fold)
    GROUP BY ALL
), rates AS (
    SELECT row_id, r.period, r.category,
           (coalesce(sum(frauds), 0) + 10 * prior) / (coalesce(sum(seen), 0) + 10) AS rate
    FROM category_values r JOIN priors USING (period, fold)
    LEFT JOIN evidence e
      ON e.category = r.category AND e.value = r.value AND (r.period <> 'fit' OR e.fold <> r.fold)
    GROUP BY row_id, r.period, r.category, prior
) {_PIVOT_ENCODINGS}
"""

ORDERED_TARGET_ENCODING = f"""
WITH {_CATEGORY_VALUES_CTES},
rates AS (
    SELECT row_id, period, category,
           (count(*) FILTER (period = 'fit' AND is_fraud = 1) OVER earlier + 0.05::DOUBLE)
               / (count(*) FILTER (period = 'fit') OVER earlier + 1) AS rate
    FROM category_values
    WINDOW earlier AS (
        PARTITION BY category, value ORDER BY event_time
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    )
) {_PIVOT_ENCODINGS}
"""
