"""Jobs that profile account behaviour over the full transfer and payment history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.functions.arithmetic import amount_ratio, z_score
from remitwatch.functions.clock import calendar_features
from remitwatch.operators.inputs import LABEL
from remitwatch.operators.profiles import (
    RECIPIENT,
    SENDER,
    AccountRole,
    count_pairs,
    summarise_pairs,
    profile_accounts,
    profile_all_roles,
    profile_amounts,
    profile_payers,
)
from remitwatch.operators.skew import salted_left_join
from remitwatch.operators.snapshots import get_max_event_time
from remitwatch.sources.schemas import NEW_TRANSFERS, PAYMENTS, TRANSFERS
from remitwatch.sources.tables import read_clean, read_history
from remitwatch.storage import new_scratch_path, store, write_json


def sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transfer count, amount statistics and distinct recipient count per sender."""
    return profile_accounts(
        summarise_pairs(read_clean(spark, data_dir, TRANSFERS)), SENDER
    )


def recipient_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transfer count, amount statistics and distinct sender count per recipient."""
    return profile_accounts(
        summarise_pairs(read_clean(spark, data_dir, TRANSFERS)), RECIPIENT
    )


def payment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics, success rate and distinct merchant and country counts per payer."""
    return profile_payers(read_clean(spark, data_dir, PAYMENTS))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers per directed sender-recipient pair."""
    return count_pairs(summarise_pairs(read_clean(spark, data_dir, TRANSFERS)))


def account_profile_store(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of sender, recipient and payer profiles for all accounts.

    A JSON sidecar records each log's latest event time. Only later rows may be scored against these profiles.
    """
    path = f"{work_dir or new_scratch_path(spark, 'profiles')}/account_profiles"
    history = read_history(spark, data_dir)
    profiles = store(profile_all_roles(history.transfers, history.payments), path)
    max_event_times = {
        name: get_max_event_time(log) for name, log in history.logs.items()
    }
    write_json(
        spark,
        f"{path}/_covered_until.json",
        {name: ts and ts.isoformat() for name, ts in max_event_times.items()},
    )
    return profiles


def unusual_amounts(
    spark: SparkSession, data_dir: str, *, least_z_score: float = 3.0
) -> DataFrame:
    """Find new transfers with a high amount z-score relative to the sender's or recipient's pre-batch history."""
    batch = read_clean(spark, data_dir, NEW_TRANSFERS)
    batch_start = batch.agg(F.min("event_time")).scalar()
    history = read_clean(spark, data_dir, TRANSFERS).where(
        F.col("event_time") < batch_start
    )
    roles = {"sender": SENDER, "recipient": RECIPIENT}
    enriched = salted_left_join(
        batch.select("row_id", "user_id", "recipient_id", "amount"),
        *((profile_amounts(history, role), [role.account]) for role in roles.values()),
    )

    def build_metrics(side: str, role: AccountRole) -> Column:
        amount = F.col("amount")
        count, mean, std = map(role.statistic, ("count", "mean", "std"))
        return F.struct(
            F.lit(side).alias("side"),
            F.col(role.account).alias("account_id"),
            amount,
            count.alias("history_count"),
            z_score(amount, count, mean, std).alias("z_score"),
            amount_ratio(amount, count, mean).alias("amount_ratio"),
        )

    metrics = enriched.select(
        "row_id",
        F.inline(F.array(*(build_metrics(side, role) for side, role in roles.items()))),
    )
    return metrics.where(
        (F.col("history_count") > 0) & (F.col("z_score") >= least_z_score)
    )


def calendar_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer volume and fraud rate by month, weekday and hour to assess the model's calendar features."""
    transfers = read_clean(spark, data_dir, TRANSFERS).withColumns(
        calendar_features(F.col("event_time"))
    )
    return transfers.groupBy("month", "dayofweek", "hour", "is_weekend").agg(
        F.count("*").alias("transfer_count"),
        F.sum(LABEL).alias("fraud_count"),
        F.avg(LABEL).alias("fraud_rate"),
    )
