"""Model monitoring jobs: daily alerts, monetary impact and model comparison."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitwatch.functions.arithmetic import is_finite, ratio, sum_if
from remitwatch.functions.clock import day_of, week_start
from remitwatch.functions.decisions import is_alert
from remitwatch.models.boosted_trees import SCORE, apply_threshold
from remitwatch.operators.inputs import LABEL
from remitwatch.operators.ranking import evaluate_at
from remitwatch.settings import ALERT_THRESHOLD
from remitwatch.sources.csv_export import read_csv, write_csv
from remitwatch.sources.tables import read_labelled_scores, read_scores
from remitwatch.storage import new_scratch_path

_MODEL_AND_DAY = ["model_name", "event_date"]


def _read_scores_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scores(spark, data_dir).withColumn(
        "event_date", day_of(F.col("event_time"))
    )


def alert_summary(
    spark: SparkSession, data_dir: str, *, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Count scored rows and alerts per model and day. Rows without a timestamp are grouped under a null date."""
    row_count = F.count("*")
    alert_count = F.count_if(is_alert(F.col("score"), threshold))
    grouped = _read_scores_with_date(spark, data_dir).groupBy(*_MODEL_AND_DAY)
    return grouped.agg(
        row_count.alias("scored_rows"),
        alert_count.alias("alerts"),
        (alert_count / row_count).alias("alert_rate"),
    )


def daily_review_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = ALERT_THRESHOLD,
    queue_length: int = 20,
) -> DataFrame:
    """Return the top ``queue_length`` alerts by score per model and day for the fraud team to review."""
    scored = _read_scores_with_date(spark, data_dir).where(
        is_alert(F.col("score"), threshold)
    )
    alerts = (
        scored.dropna(subset="event_date")
        .select(*_MODEL_AND_DAY, "transfer_id", "score")
        .distinct()
    )
    # Spark also applies the row_number limit before the shuffle, so high-volume days do not cause partition skew.
    position = F.row_number().over(
        Window.partitionBy(*_MODEL_AND_DAY).orderBy(F.desc("score"), "transfer_id")
    )
    queue = alerts.withColumn("queue_position", position).where(
        F.col("queue_position") <= queue_length
    )
    daily_counts = alerts.groupBy(*_MODEL_AND_DAY).agg(
        F.count("*").alias("alerts_that_day")
    )
    return queue.join(daily_counts, _MODEL_AND_DAY).select(
        *_MODEL_AND_DAY, "queue_position", "transfer_id", "score", "alerts_that_day"
    )


def weekly_model_quality(
    spark: SparkSession, data_dir: str, *, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute weekly precision, recall and ROC-AUC per model to detect when retraining is needed."""
    keys = ["model_name", "week_start"]
    scored = read_labelled_scores(spark, data_dir).where(F.isnotnull("event_time"))
    metrics = evaluate_at(
        scored.withColumn("week_start", week_start(F.col("event_time"))),
        keys,
        threshold,
    )
    alert_count = (F.col("tp") + F.col("fp")).alias("alerts")
    return metrics.select(
        *keys, "row_count", "fraud_count", alert_count, "precision", "recall", "roc_auc"
    )


def caught_amount_by_currency(
    spark: SparkSession, data_dir: str, *, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Sum the absolute amounts of caught fraud, missed fraud and false positives per model, holdout and currency."""
    abs_amount = F.abs("amount")
    is_fraud = F.col(LABEL) == 1
    is_flagged = is_alert(F.col("score"), threshold)
    caught_amount = sum_if(is_fraud & is_flagged, abs_amount)
    missed_amount = sum_if(is_fraud & ~is_flagged, abs_amount)
    valid_rows = read_labelled_scores(spark, data_dir).where(
        F.isnotnull("currency") & is_finite(F.col("amount"))
    )
    return valid_rows.groupBy("model_name", "holdout", "currency").agg(
        F.count("*").alias("row_count"),
        caught_amount.alias("caught_amount"),
        missed_amount.alias("missed_amount"),
        sum_if(~is_fraud & is_flagged, abs_amount).alias("false_alert_amount"),
        ratio(caught_amount, caught_amount + missed_amount).alias("amount_recall"),
    )


def model_disagreement(
    spark: SparkSession, data_dir: str, *, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Count the transfers flagged by both, one or neither model, per model pair and label.

    Transfers are pre-aggregated by their set of predictions. Only the few distinct sets are then
    exploded into model pairs, which avoids a self-join on transfers.
    """
    prediction = F.struct(
        F.col("model_name").alias("model"),
        is_alert(F.col("score"), threshold).alias("alert"),
    )
    by_transfer = read_labelled_scores(spark, data_dir).groupBy("transfer_id", LABEL)
    prediction_sets = (
        by_transfer.agg(F.sort_array(F.collect_set(prediction)).alias("verdicts"))
        .groupBy(LABEL, "verdicts")
        .count()
    )
    model_pairs = (
        prediction_sets.withColumn("a", F.explode("verdicts"))
        .withColumn("b", F.explode("verdicts"))
        .where(F.col("a.model") < F.col("b.model"))
    )

    def count_transfers_if(condition: Column) -> Column:
        return sum_if(condition, F.col("count"))

    alert_a = F.col("a.alert")
    alert_b = F.col("b.alert")
    return model_pairs.groupBy(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), LABEL
    ).agg(
        count_transfers_if(alert_a & alert_b).alias("both_alert"),
        count_transfers_if(alert_a & ~alert_b).alias("only_a"),
        count_transfers_if(~alert_a & alert_b).alias("only_b"),
        count_transfers_if(~alert_a & ~alert_b).alias("neither"),
    )


def export_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Export scores and predictions to CSV with a header, overwriting existing output, and read the result back."""
    path = f"{work_dir or new_scratch_path(spark, 'export')}/predictions"
    scored = read_scores(spark, data_dir).select(
        "transfer_id",
        "model_name",
        "event_time",
        "amount",
        "currency",
        F.col("score").alias(SCORE),
    )
    predictions = apply_threshold(scored, threshold)
    write_csv(predictions, path)
    return read_csv(spark, path, predictions.schema)
