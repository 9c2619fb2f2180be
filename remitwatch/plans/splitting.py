"""Jobs that order the logs by event time and split them into warm-up, fit, validation and test periods."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitwatch.frames import create_local_df, union_all
from remitwatch.operators.chronology import with_time_positions
from remitwatch.operators.inputs import LABEL
from remitwatch.operators.periods import PERIODS, find_period_cutoffs
from remitwatch.operators.snapshots import History, get_history_before_batch
from remitwatch.settings import SplitSettings
from remitwatch.sources.schemas import NEW_TRANSFERS, TRANSFERS
from remitwatch.sources.tables import read_clean, read_history
from remitwatch.storage import new_scratch_path, store


def _union_logs(history: History) -> DataFrame:
    return union_all(
        log.withColumn("source_table", F.lit(name))
        for name, log in history.logs.items()
    )


def chronological_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean transfer's position in event-time order, which differs from arrival order."""
    transfers = read_clean(spark, data_dir, TRANSFERS).select("row_id", "event_time")
    return with_time_positions(transfers, F.col("row_id"))


def time_cut_points(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the exact start timestamps of the fit, validation and test periods."""
    return create_local_df(
        spark,
        [astuple(find_period_cutoffs(read_clean(spark, data_dir, TRANSFERS), split))],
        "transfer_rows bigint, train_rows bigint,"
        " fit_start timestamp_ntz, validation_start timestamp_ntz, test_start timestamp_ntz",
    )


def transfer_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Assign each transfer a period. The clean log is written partitioned by period to allow partition pruning."""
    work_dir = work_dir or new_scratch_path(spark, "periods")
    transfers = read_clean(spark, data_dir, TRANSFERS)
    stored = store(
        find_period_cutoffs(transfers, split).label(transfers),
        f"{work_dir}/transfer_periods",
        ["period"],
    )
    return stored.select("row_id", "event_time", LABEL, "period")


def aligned_payment_periods(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Assign each payment a period using the transfer log's cutoffs, so both histories end at the same time."""
    history = read_history(spark, data_dir)
    return find_period_cutoffs(history.transfers, split).label(history.payments)


def period_extents(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return row count, time range, fraud count and history size per log and period, including empty periods."""
    history = read_history(spark, data_dir)
    period_stats = (
        find_period_cutoffs(history.transfers, split)
        .label(_union_logs(history))
        .groupBy("source_table", "period")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.sum(LABEL).alias("fraud_count"),
        )
    )
    all_periods = create_local_df(
        spark,
        [
            (name, period, index)
            for name in history.logs
            for index, period in enumerate(PERIODS)
        ],
        "source_table string, period string, number int",
    )
    filled_stats = all_periods.join(
        period_stats, ["source_table", "period"], "left"
    ).fillna(0)
    prior_window = (
        Window.partitionBy("source_table")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return filled_stats.select(
        "source_table",
        "period",
        "row_count",
        "first_time",
        "last_time",
        F.coalesce(F.sum("row_count").over(prior_window), F.lit(0)).alias(
            "history_rows"
        ),
        F.when(F.col("source_table") == TRANSFERS.name, F.col("fraud_count")).alias(
            "fraud_count"
        ),
    )


def period_histories(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the size and last event time of the history (all earlier periods) for each period after warm-up."""
    history = read_history(spark, data_dir)
    snapshots = _union_logs(
        history.before_each(find_period_cutoffs(history.transfers, split).starts)
    )
    return snapshots.groupBy("source_table", "period").agg(
        F.count("*").alias("history_rows"),
        F.count_distinct("user_id").alias("users"),
        F.max("event_time").alias("last_time"),
    )


def history_before_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of both logs used as history when scoring new transfers, for auditing their features."""
    history = get_history_before_batch(
        read_history(spark, data_dir), read_clean(spark, data_dir, NEW_TRANSFERS)
    )
    counterparty = F.coalesce("recipient_id", "merchant_id").alias("counterparty_id")
    return _union_logs(history).select(
        "source_table", "event_time", "user_id", counterparty, "amount"
    )
