"""DuckDB reference queries for the evaluation jobs."""

from remitwatch.plans.shared_sql import SCORES

_CURVE_CTES = f"""{SCORES},
placed AS (
    SELECT model_name, holdout, score, is_fraud,
           count(*) FILTER (is_fraud = 1) OVER falling AS tp,
           count(*) FILTER (is_fraud = 0) OVER falling AS fp,
           count(*) FILTER (is_fraud = 1) OVER (PARTITION BY model_name, holdout) AS frauds,
           (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM labelled
    WINDOW falling AS (PARTITION BY model_name, holdout ORDER BY score DESC),
           rising AS (PARTITION BY model_name, holdout ORDER BY score)
), curve AS (
    SELECT DISTINCT model_name, holdout, score AS threshold, tp, fp, frauds,
           tp / (tp + fp) AS precision, coalesce(tp / nullif(frauds, 0), 0) AS recall
    FROM placed
), ranking AS (
    SELECT model_name, holdout, count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
           count(*) FILTER (is_fraud = 0) AS legitimate_count,
           (avg(middle_rank) FILTER (is_fraud = 1) - (fraud_count + 1) / 2) / nullif(legitimate_count, 0) AS roc_auc,
           coalesce(avg(tp / (tp + fp)) FILTER (is_fraud = 1), 0) AS average_precision
    FROM placed GROUP BY model_name, holdout
), best AS (
    SELECT model_name, floor_percent::INT AS floor_percent, threshold, precision, recall
    FROM curve JOIN range(50, 101, 5) floors(floor_percent) ON 100 * tp >= floor_percent * frauds
    WHERE holdout = 'validation' AND frauds > 0
    QUALIFY row_number() OVER (PARTITION BY model_name, floor_percent ORDER BY precision DESC, threshold) = 1
)"""

# Requires a `decided` CTE containing the labelled rows and their alert flag.
_CLASSIFICATION_CTES = """
confusion AS (
    SELECT model_name, holdout,
           count(*) FILTER (is_fraud = 0 AND NOT alert) AS tn, count(*) FILTER (is_fraud = 0 AND alert) AS fp,
           count(*) FILTER (is_fraud = 1 AND NOT alert) AS fn, count(*) FILTER (is_fraud = 1 AND alert) AS tp
    FROM decided GROUP BY ALL
), classes AS (
    SELECT model_name, holdout, class_label,
           coalesce(hits / nullif(claims, 0), 0) AS precision, coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support, accuracy
    FROM (
        SELECT model_name, holdout, unnest(['0', '1']) AS class_label, unnest([tn, tp]) AS hits,
               unnest([tn + fn, tp + fp]) AS claims, unnest([tn + fp, tp + fn]) AS support,
               (tn + tp) / (tn + fp + fn + tp) AS accuracy
        FROM confusion
    )
), report AS (
    FROM classes
    UNION ALL
    SELECT model_name, holdout, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT model_name, holdout, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
           weighted_avg(f1, support), sum(support)::BIGINT, accuracy
    FROM classes GROUP BY ALL
)"""

PRECISION_RECALL_CURVE = f"WITH {_CURVE_CTES} SELECT * EXCLUDE (frauds) FROM curve"

BEST_THRESHOLD = f"WITH {_CURVE_CTES} SELECT * EXCLUDE (floor_percent) FROM best WHERE floor_percent = 70"

CONFUSION_MATRIX = f"WITH {SCORES}, decided AS (FROM labelled), {_CLASSIFICATION_CTES} SELECT * FROM confusion"

CLASSIFICATION_REPORT = f"WITH {SCORES}, decided AS (FROM labelled), {_CLASSIFICATION_CTES} SELECT * FROM report"

ROC_AUC = f"WITH {_CURVE_CTES} SELECT model_name, holdout, fraud_count, legitimate_count, roc_auc FROM ranking"

AVERAGE_PRECISION = f"""
WITH {_CURVE_CTES}
SELECT model_name, holdout, row_count, fraud_count, average_precision FROM ranking
"""

EVALUATION_REPORT = f"""
WITH {_CURVE_CTES},
chosen AS (SELECT model_name, threshold FROM best WHERE floor_percent = 70),
decided AS (
    SELECT model_name, holdout, is_fraud, score >= threshold AS alert
    FROM labelled JOIN chosen USING (model_name) WHERE holdout = 'test'
), {_CLASSIFICATION_CTES}
SELECT model_name, threshold, tn, fp, fn, tp, fraud.accuracy, fraud.precision, fraud.recall, fraud.f1,
       plain.f1 AS macro_f1, weighted.f1 AS weighted_f1, roc_auc, average_precision
FROM chosen JOIN confusion USING (model_name) JOIN ranking USING (model_name, holdout)
JOIN (FROM report WHERE class_label = '1') fraud USING (model_name)
JOIN (FROM report WHERE class_label = 'macro avg') plain USING (model_name)
JOIN (FROM report WHERE class_label = 'weighted avg') weighted USING (model_name)
"""

RECALL_FLOOR_SWEEP = f"""
WITH {_CURVE_CTES}
SELECT best.model_name, floor_percent, threshold, precision AS validation_precision, recall AS validation_recall,
       count(score) AS test_alerts, count(*) FILTER (is_fraud = 1) AS test_frauds_caught
FROM best LEFT JOIN labelled l ON l.model_name = best.model_name AND holdout = 'test' AND score >= threshold
GROUP BY ALL
"""
