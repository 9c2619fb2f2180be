"""Exact thresholds and evaluation metrics for every model in the historical scores table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.functions.decisions import (
    CONFUSION_COLUMNS,
    accuracy,
    compute_class_metrics,
)
from remitwatch.operators.bootstrap import METRICS, compute_bootstrap_metrics
from remitwatch.operators.calibration import calibrate, fit_calibration
from remitwatch.operators.periods import TEST, VALIDATION
from remitwatch.operators.ranking import (
    ALL_ROWS,
    ON_TEST,
    ON_VALIDATION,
    find_best_thresholds,
    confusion_counts,
    build_holdout_curve,
    build_nested_report,
    ranking_metrics,
    score_curve,
    tune_and_evaluate,
)
from remitwatch.settings import ALERT_THRESHOLD, RECALL_FLOOR
from remitwatch.sources.tables import read_labelled_scores
from remitwatch.storage import materialize, new_scratch_path, store, write_reports

MODEL = ["model_name"]
MODEL_AND_HOLDOUT = ["model_name", "holdout"]


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score, per model and holdout."""
    return score_curve(read_labelled_scores(spark, data_dir), MODEL_AND_HOLDOUT).select(
        *MODEL_AND_HOLDOUT,
        "threshold",
        ALL_ROWS.tp.alias("tp"),
        ALL_ROWS.fp.alias("fp"),
        ALL_ROWS.precision.alias("precision"),
        ALL_ROWS.recall.alias("recall"),
    )


def best_threshold(
    spark: SparkSession, data_dir: str, *, recall_floor: float = RECALL_FLOOR
) -> DataFrame:
    """Find each model's highest-precision validation threshold with a recall of at least ``recall_floor``."""
    curve_df = score_curve(read_labelled_scores(spark, data_dir, VALIDATION), MODEL)
    return find_best_thresholds(curve_df, MODEL, recall_floor).drop("fraud_count")


def confusion_matrix(
    spark: SparkSession, data_dir: str, *, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Count true and false positives and negatives per model and holdout."""
    return confusion_counts(
        read_labelled_scores(spark, data_dir), MODEL_AND_HOLDOUT, threshold
    )


def classification_report(
    spark: SparkSession, data_dir: str, *, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute per-class and averaged precision, recall, F1 and support, plus overall accuracy."""
    class_structs = [
        F.struct(
            F.lit(label).alias("class_label"),
            *(value.alias(name) for name, value in metrics._asdict().items()),
        )
        for label, metrics in compute_class_metrics().items()
    ]
    counts_df = confusion_matrix(spark, data_dir, threshold=threshold)
    return counts_df.select(
        *MODEL_AND_HOLDOUT,
        F.inline(F.array(*class_structs)),
        accuracy().alias("accuracy"),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC-AUC: the fraction of fraud-legitimate pairs ranked correctly, counting ties as half."""
    metrics_df = ranking_metrics(
        read_labelled_scores(spark, data_dir), MODEL_AND_HOLDOUT
    )
    return metrics_df.select(
        *MODEL_AND_HOLDOUT, "fraud_count", "legitimate_count", "roc_auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean precision at the fraud rows' scores. Unlike ROC-AUC, this is sensitive to class imbalance."""
    metrics_df = ranking_metrics(
        read_labelled_scores(spark, data_dir), MODEL_AND_HOLDOUT
    )
    return metrics_df.select(
        *MODEL_AND_HOLDOUT, "row_count", "fraud_count", "average_precision"
    )


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    recall_floor: float = RECALL_FLOOR,
) -> DataFrame:
    """Tune each model's threshold on the validation set and overwrite its JSON report for the test set."""
    work_dir = work_dir or new_scratch_path(spark, "reports")
    metrics_df = materialize(
        tune_and_evaluate(read_labelled_scores(spark, data_dir), MODEL, recall_floor),
        "figures",
    )
    write_reports(build_nested_report(metrics_df, MODEL), f"{work_dir}/model_reports")
    metric_columns = [
        "accuracy",
        "precision",
        "recall",
        "f1",
        "macro_f1",
        "weighted_f1",
        "roc_auc",
        "average_precision",
    ]
    return metrics_df.select(*MODEL, "threshold", *CONFUSION_COLUMNS, *metric_columns)


def metric_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 2_000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute bootstrap confidence intervals for each model's test metrics, which are noisy with few fraud cases.

    The threshold is fixed at the value tuned on validation. Models whose test set lacks a class are omitted.
    """
    metrics_df = tune_and_evaluate(read_labelled_scores(spark, data_dir), MODEL).dropna(
        subset="roc_auc"
    )
    metrics_df = materialize(metrics_df, "figures")
    renames = {"row_count": "test_rows", "fraud_count": "test_frauds"}
    estimates_df = metrics_df.unpivot(
        [*MODEL, *renames], METRICS, "metric", "estimate"
    ).withColumnsRenamed(renames)
    bootstrap_df = compute_bootstrap_metrics(
        read_labelled_scores(spark, data_dir, TEST), metrics_df, MODEL, resamples, seed
    )
    by_metric = bootstrap_df.unpivot(MODEL, METRICS, "metric", "value").groupBy(
        *MODEL, "metric"
    )
    bounds_df = by_metric.agg(
        F.percentile("value", (1 - level) / 2).alias("lower_bound"),
        F.percentile("value", (1 + level) / 2).alias("upper_bound"),
    )
    return estimates_df.join(bounds_df, [*MODEL, "metric"])


def recall_floor_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    floor_percents: Sequence[int] = range(50, 101, 5),
) -> DataFrame:
    """Find the validation threshold for each recall floor, with the resulting test alerts and true positives."""
    floor_percent = F.col("floor_percent")
    curve_df = build_holdout_curve(read_labelled_scores(spark, data_dir), MODEL).where(
        ON_VALIDATION.frauds > 0
    )
    candidates_df = curve_df.withColumn(
        "floor_percent", F.explode(F.lit(list(floor_percents)))
    )
    best_point = ON_VALIDATION.best_point(
        floor_percent / 100, alerts=ON_TEST.tp + ON_TEST.fp, caught=ON_TEST.tp
    )
    return (
        candidates_df.groupBy(*MODEL, floor_percent)
        .agg(best_point.alias("best"))
        .select(
            *MODEL,
            floor_percent,
            "best.threshold",
            F.col("best.precision").alias("validation_precision"),
            F.col("best.recall").alias("validation_recall"),
            F.col("best.alerts").alias("test_alerts"),
            F.col("best.caught").alias("test_frauds_caught"),
        )
    )


def score_calibration(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Fit and save each model's mapping from score to validation fraud rate, then calibrate its distinct scores."""
    path = f"{work_dir or new_scratch_path(spark, 'calibration')}/calibration_steps"
    steps_df = store(
        fit_calibration(read_labelled_scores(spark, data_dir, VALIDATION), MODEL), path
    )
    scores_df = read_labelled_scores(spark, data_dir).select(*MODEL, "score").distinct()
    return calibrate(scores_df, steps_df, MODEL).dropna(subset="calibrated_score")
