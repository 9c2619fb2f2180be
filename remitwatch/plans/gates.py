"""Data quality and leakage checks for the logs used as feature history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.errors import DataError, LeakageError
from remitwatch.frames import union_all
from remitwatch.functions.arithmetic import sum_if
from remitwatch.operators.inputs import LABEL
from remitwatch.operators.quality import count_missing_values, get_invalid_rows
from remitwatch.operators.timelines import history_sizes
from remitwatch.sources.csv_records import get_accepted_records
from remitwatch.sources.schemas import LOGS, NEW_TRANSFERS
from remitwatch.sources.tables import (
    read_clean,
    read_csv_delivery,
    read_history,
    read_table,
)
from remitwatch.storage import materialize


def missing_value_gate(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count missing values per column in both logs and the new batch. If ``strict``, raise when any are found."""
    counts = union_all(
        count_missing_values(read_table(spark, data_dir, log)).withColumn(
            "source_table", F.lit(log.name)
        )
        for log in LOGS
    ).select(
        "source_table", "column_name", "row_count", "missing_count", "table_passes"
    )
    if strict and (
        failed_tables := counts.where(~F.col("table_passes"))
        .select("source_table")
        .distinct()
        .collect()
    ):
        raise DataError(
            f"Values are missing in {', '.join(sorted(name for (name,) in failed_tables))}"
        )
    return counts


def unclean_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid rows other jobs exclude, by table and the reason and column of the first failed check."""
    invalid_rows = union_all(
        get_invalid_rows(read_table(spark, data_dir, log), log.flag).withColumn(
            "source_table", F.lit(log.name)
        )
        for log in LOGS
    )
    return invalid_rows.groupBy("source_table", "reason", "bad_column").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(LABEL) == 1).alias("fraud_count"),
    )


def leakage_guard(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count rows in each full log at or after each daily batch's start. If ``strict``, raise on any overlap."""
    history = read_history(spark, data_dir)
    batches = read_clean(spark, data_dir, NEW_TRANSFERS).groupBy("batch_date")
    batch_starts = materialize(
        batches.agg(F.min("event_time").alias("batch_start")), "batch-starts"
    )
    agg_exprs = [F.max("event_time").alias("history_end"), F.count("*").alias("size")]
    log_stats = union_all(
        log.agg(F.lit(name).alias("history_table"), *agg_exprs)
        for name, log in history.logs.items()
    )
    overlap_count = F.col("size") - F.col("history_rows")
    report = (
        history_sizes(batch_starts, history)
        .join(F.broadcast(log_stats), "history_table")
        .select(
            "batch_date",
            "history_table",
            "batch_start",
            "history_end",
            overlap_count.alias("overlapping_rows"),
            (overlap_count > 0).alias("leaks"),
        )
    )
    if strict and (
        leak := report.where("leaks").orderBy("batch_date", "history_table").first()
    ):
        raise LeakageError(
            f"The history of {leak.history_table} reaches into the batch of {leak.batch_date}"
        )
    return report


def batch_file_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch file's history cutoff and the number of earlier rows in each log."""
    records = get_accepted_records(
        read_csv_delivery(spark, data_dir, NEW_TRANSFERS).records()
    )
    file_stats = records.groupBy("file_name").agg(
        F.count("*").alias("batch_rows"), F.min("event_time").alias("batch_start")
    )
    history = read_history(spark, data_dir)
    history_counts = history_sizes(materialize(file_stats, "batch-starts"), history)
    transfer_count, payment_count = (
        sum_if(F.col("history_table") == name, F.col("history_rows"))
        for name in history.logs
    )
    return history_counts.groupBy(*file_stats.columns).agg(
        transfer_count.alias("transfer_history_rows"),
        payment_count.alias("payment_history_rows"),
        ((transfer_count > 0) & (payment_count > 0)).alias("history_available"),
    )
