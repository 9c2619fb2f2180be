"""Feature table jobs. Historical features use only events strictly before each transfer."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.frames import parallel_map
from remitwatch.functions.clock import month_start
from remitwatch.operators.inputs import LABEL, MODEL_FEATURES
from remitwatch.operators.periods import find_period_cutoffs
from remitwatch.operators.snapshots import History, build_holdout_features
from remitwatch.operators.timelines import (
    features_at_month_start,
    features_at_own_time,
    trailing_activity,
)
from remitwatch.plans.ingestion import ingest_payment_files, ingest_transfer_files
from remitwatch.settings import SplitSettings
from remitwatch.sources.feature_table import FeatureTable
from remitwatch.sources.logs import LogPaths
from remitwatch.sources.schemas import NEW_TRANSFERS
from remitwatch.sources.tables import read_csv_delivery, read_history
from remitwatch.storage import new_scratch_path, store, store_partitions
from remitwatch.workflows.batch_files import store_file_features
from remitwatch.workflows.inference import store_batch_features


def snapshot_features(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Compute the 30 model features for each test transfer from a snapshot as of the start of the test period."""
    history = read_history(spark, data_dir)
    return build_holdout_features(
        history, find_period_cutoffs(history.transfers, split)
    ).select("row_id", *MODEL_FEATURES, LABEL)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    split: SplitSettings = SplitSettings(),
    strict: bool = False,
) -> FeatureTable:
    """Quarantine invalid rows from ``data_dir`` and write the training features, both under ``work_dir``."""
    history = LogPaths.in_folder(data_dir, strict).load(spark, work_dir)
    return FeatureTable(spark, f"{work_dir}/features").build(history, split)


def training_feature_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    strict: bool = False,
) -> DataFrame:
    """Write labelled features for the fit, validation and test periods, using the history before each period."""
    table = build_feature_table(
        spark, data_dir, work_dir or new_scratch_path(spark, "features"), split, strict
    )
    return table.read().select("row_id", "period", *MODEL_FEATURES, LABEL)


def training_features_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
    strict: bool = False,
) -> DataFrame:
    """Ingest the transfer and payment CSV files and write the labelled training features."""
    work_dir = work_dir or new_scratch_path(spark, "features")
    ingested = parallel_map(
        spark,
        lambda ingest: ingest(spark, data_dir, work_dir=work_dir, strict=strict),
        [ingest_transfer_files, ingest_payment_files],
    )
    table = FeatureTable(spark, f"{work_dir}/features").build(History(*ingested), split)
    return table.read().select("file_name", "line_no", "period", *MODEL_FEATURES, LABEL)


def batch_features(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write features for all new transfers, using the history before the earliest transfer in the batch."""
    log_paths = LogPaths.in_folder(data_dir, strict)
    features = store_batch_features(
        spark,
        NEW_TRANSFERS.path(data_dir),
        log_paths,
        work_dir or new_scratch_path(spark, "batch"),
    )
    return features.select("row_id", "event_time", *MODEL_FEATURES)


def batch_file_features(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Write features for each batch file, using the history before that file's earliest transfer.

    If ``files`` is given, reprocess only those files and preserve the existing rows for all others.
    """
    delivery = read_csv_delivery(spark, data_dir, NEW_TRANSFERS)
    if files is not None:
        delivery = replace(
            delivery, lines=delivery.lines.where(F.col("file_name").isin(list(files)))
        )
    features = store_file_features(
        delivery,
        read_history(spark, data_dir),
        work_dir or new_scratch_path(spark, "batch-files"),
    )
    return features.select("file_name", "line_no", "batch_start", *MODEL_FEATURES)


def monthly_backfill_features(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill features for the full transfer log, treating each calendar month as one scoring batch.

    If ``months`` is given, overwrite only the monthly partitions containing those dates.
    """
    history = read_history(spark, data_dir)
    month_filter = (
        F.lit(True)
        if months is None
        else F.col("snapshot_month").isin([day.replace(day=1) for day in months])
    )
    transfers = history.transfers.withColumn(
        "snapshot_month", month_start(F.col("event_time"))
    ).where(month_filter)
    write = store if months is None else store_partitions
    path = f"{work_dir or new_scratch_path(spark, 'backfill')}/monthly_features"
    with history.sized():
        features = features_at_month_start(transfers, history).select(
            "row_id", "snapshot_month", *MODEL_FEATURES, LABEL
        )
        return write(features, path, ["snapshot_month"]).where(month_filter)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for each transfer from all earlier events, as if scoring it individually."""
    history = read_history(spark, data_dir)
    return features_at_own_time(history.transfers, history).select(
        "row_id", "event_time", *MODEL_FEATURES, LABEL
    )


def trailing_window_features(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Compute trailing-window aggregates per transfer. Unlike profiles, these do not grow with history length."""
    history = read_history(spark, data_dir)
    lookup_cols = ["event_time", "user_id", "recipient_id"]
    return trailing_activity(
        history.transfers.select("row_id", *lookup_cols), history, timedelta(days=days)
    ).drop(*lookup_cols)
