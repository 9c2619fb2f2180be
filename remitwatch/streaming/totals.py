"""Incrementally updated streaming aggregates.

Late rows must never be dropped, so a watermark cannot be used to evict executor state.
The output table holds the state instead: each micro-batch is aggregated and then upserted into it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.frames import union_all
from remitwatch.functions.clock import day_of, truncate_to_hour, week_start
from remitwatch.functions.decisions import is_alert, is_probability
from remitwatch.functions.summaries import max_combiner, min_combiner, total
from remitwatch.operators.profiles import PAIR_KEYS, PAIR_COUNT, RECIPIENT
from remitwatch.operators.quality import get_valid_rows
from remitwatch.settings import ALERT_THRESHOLD, TriggerSettings
from remitwatch.sources.incremental import SeenKeys, SummaryTable
from remitwatch.sources.profile_store import ProfileStore
from remitwatch.sources.schemas import PAST_SCORES, PAYMENTS, TRANSFERS, Log
from remitwatch.sources.tables import stream_table
from remitwatch.storage import new_scratch_path
from remitwatch.streaming.runner import run_stream


def _read_clean_stream(
    spark: SparkSession, data_dir: str, log: Log, pace: TriggerSettings
) -> DataFrame:
    return get_valid_rows(stream_table(spark, data_dir, log, pace), log.flag)


def stream_recipient_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Incrementally update each recipient's profile and latest transfer time."""
    path = f"{work_dir or new_scratch_path(spark, 'stream')}/recipient_profiles"
    profile_store = ProfileStore(spark, path, RECIPIENT, latest="event_time")
    transfers_df = _read_clean_stream(spark, data_dir, TRANSFERS, pace).select(
        *PAIR_KEYS, "amount", "event_time"
    )
    run_stream(transfers_df, f"{path}.checkpoint", profile_store.add, pace)
    return profile_store.read().withColumnRenamed("latest", "last_time")


def stream_pair_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Incrementally update the transfer count and first and last event times per sender-recipient pair."""
    path = f"{work_dir or new_scratch_path(spark, 'stream')}/pair_counts"
    combiners = {
        PAIR_COUNT: total,
        "first_time": min_combiner,
        "last_time": max_combiner,
    }
    pair_summary = SummaryTable(spark, path, PAIR_KEYS, combiners)
    event_time = F.col("event_time")
    transfers_df = _read_clean_stream(spark, data_dir, TRANSFERS, pace).select(
        *PAIR_KEYS,
        F.lit(1).alias(PAIR_COUNT),
        event_time.alias("first_time"),
        event_time.alias("last_time"),
    )
    run_stream(transfers_df, f"{path}.checkpoint", pair_summary.upsert, pace)
    return pair_summary.read()


def stream_daily_user_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Incrementally update daily transfer and payment totals per user. Late rows count towards their event date."""
    path = f"{work_dir or new_scratch_path(spark, 'stream')}/daily_activity"
    event_date = day_of(F.col("event_time")).alias("event_date")
    transfers_df = _read_clean_stream(spark, data_dir, TRANSFERS, pace).select(
        "user_id",
        event_date,
        F.lit(1).alias("transfer_count"),
        F.col("amount").alias("transfer_sum"),
    )
    payments_df = _read_clean_stream(spark, data_dir, PAYMENTS, pace).select(
        "user_id",
        event_date,
        F.lit(1).alias("payment_count"),
        F.col("amount").alias("payment_sum"),
        F.col("transaction_successful").alias("successful_payments"),
    )
    events_df = union_all([transfers_df, payments_df])
    keys = ["user_id", "event_date"]
    combiners = {name: total for name in events_df.columns if name not in keys}
    daily_summary = SummaryTable(
        spark, path, keys, combiners, period=week_start(F.col("event_date"))
    )
    run_stream(events_df, f"{path}.checkpoint", daily_summary.upsert, pace)
    return daily_summary.read()


def stream_hourly_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Incrementally count scored rows, alerts and invalid scores per model and hour, after deduplication."""
    path = f"{work_dir or new_scratch_path(spark, 'stream')}/hourly_alerts"
    keys = ["model_name", "hour_start"]
    week = week_start(F.col("hour_start"))
    combiners = {
        "scored_rows": total,
        "alerts": total,
        "bad_scores": total,
        "max_score": max_combiner,
    }
    hourly_summary = SummaryTable(spark, path, keys, combiners, period=week)
    # Redelivered scores are exact copies, so duplicates always fall in the same week.
    seen_scores = SeenKeys(
        spark, f"{path}.delivered", ["transfer_id", "model_name"], period=week
    )

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_scores_df = seen_scores.first_seen(batch_id, batch_df.distinct())
        valid_score = F.when(is_probability(F.col("score")), F.col("score"))
        metric_columns = {
            "scored_rows": valid_score.isNotNull().cast("int"),
            "alerts": is_alert(valid_score, threshold).cast("int"),
            "bad_scores": valid_score.isNull().cast("int"),
            "max_score": valid_score,
        }
        hourly_summary.upsert(batch_id, new_scores_df.withColumns(metric_columns))

    timestamped_df = stream_table(spark, data_dir, PAST_SCORES, pace).where(
        F.isnotnull("event_time")
    )
    scores_df = timestamped_df.select(
        "transfer_id",
        "model_name",
        truncate_to_hour(F.col("event_time")).alias("hour_start"),
        "score",
    )
    run_stream(scores_df, f"{path}.checkpoint", upsert_batch, pace)
    return hourly_summary.read()
