"""Jobs that incrementally update the stored history and profiles from daily batches.

When rerun with the same ``work_dir``, these jobs apply only unprocessed batch dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.operators.periods import is_before
from remitwatch.operators.profiles import SENDER
from remitwatch.operators.skew import salted_left_join
from remitwatch.operators.snapshots import get_min_event_time
from remitwatch.sources.incremental import AppendTable, BatchLedger
from remitwatch.sources.profile_store import ProfileStore
from remitwatch.sources.schemas import NEW_TRANSFERS, TRANSFERS
from remitwatch.sources.tables import read_clean
from remitwatch.storage import new_scratch_path

# Rows that match on these columns are deliveries of the same transfer.
_DEDUP_KEYS = ["event_time", "user_id", "recipient_id", "amount", "currency"]


def _deduplicate_new_transfers(batches: DataFrame, history: DataFrame) -> DataFrame:
    """Return transfers not already in ``history``, keeping each one's rows from the earliest batch containing it."""
    earliest = batches.groupBy(*_DEDUP_KEYS).agg(
        F.min("batch_date").alias("first_batch_date")
    )
    min_event_time = get_min_event_time(batches)
    if min_event_time is not None:
        existing_keys = (
            history.where(~is_before(min_event_time)).select(*_DEDUP_KEYS).distinct()
        )
        earliest = earliest.join(existing_keys, _DEDUP_KEYS, "left_anti")
    return salted_left_join(batches, (earliest, _DEDUP_KEYS)).where(
        F.col("batch_date") <= F.col("first_batch_date")
    )


def merge_batches_into_history(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches_per_commit: int | None = None,
) -> DataFrame:
    """Append the daily batches to the stored transfer history, skipping transfers that are already present."""
    work_dir = work_dir or new_scratch_path(spark, "history")
    history = AppendTable(spark, f"{work_dir}/transfer_history")

    def append_to_history(commit_id: int, df: DataFrame, source_table: str) -> None:
        columns = [
            F.lit(source_table).alias("source_table"),
            "row_id",
            "batch_date",
            *_DEDUP_KEYS,
            "is_fraud",
        ]
        history.append(commit_id, df.select(*columns))

    def merge_batches(commit_id: int, batches: DataFrame) -> None:
        unlabelled = _deduplicate_new_transfers(batches, history.read()).withColumn(
            "is_fraud", F.lit(None).cast("int")
        )
        append_to_history(commit_id, unlabelled, NEW_TRANSFERS.name)

    if not history.exists():
        append_to_history(
            0,
            _with_null_batch_date(read_clean(spark, data_dir, TRANSFERS)),
            TRANSFERS.name,
        )
    ledger = BatchLedger(spark, f"{work_dir}/merged_batches.json")
    ledger.apply_pending(
        read_clean(spark, data_dir, NEW_TRANSFERS).drop("memo"),
        merge_batches,
        batches_per_commit,
    )
    return history.read()


def upsert_sender_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    batches_per_commit: int | None = None,
) -> DataFrame:
    """Upsert sender profiles from the daily batches. The transfer log is read only for the initial load."""
    work_dir = work_dir or new_scratch_path(spark, "sender-profiles")
    profiles = ProfileStore(
        spark, f"{work_dir}/sender_profiles", SENDER, latest="batch_date"
    )
    if not profiles.exists():
        profiles.add(0, _with_null_batch_date(read_clean(spark, data_dir, TRANSFERS)))
    ledger = BatchLedger(spark, f"{work_dir}/profiled_batches.json")
    ledger.apply_pending(
        read_clean(spark, data_dir, NEW_TRANSFERS), profiles.add, batches_per_commit
    )
    return profiles.read().withColumnRenamed("latest", "last_batch_date")


def _with_null_batch_date(transfers: DataFrame) -> DataFrame:
    return transfers.withColumn("batch_date", F.lit(None).cast("date"))
