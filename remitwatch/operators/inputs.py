"""The fraud model's 30 input features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.arithmetic import amount_ratio, z_score
from remitwatch.functions.clock import calendar_features
from remitwatch.operators.profiles import PAIR_COUNT, PAYMENT_COLUMNS, RECIPIENT, SENDER

LABEL = "is_fraud"

CATEGORICAL_FEATURES = ("user_id", "recipient_id", "currency")
CALENDAR_FEATURES = ("hour", "dayofweek", "month", "is_weekend")
MODEL_FEATURES = (
    "user_id",
    "recipient_id",
    "amount",
    "currency",
    *SENDER.columns,
    "sender_p2p_z_score",
    *RECIPIENT.columns,
    "recipient_p2p_z_score",
    "sender_p2p_amount_ratio",
    "recipient_p2p_amount_ratio",
    *PAYMENT_COLUMNS,
    PAIR_COUNT,
    *CALENDAR_FEATURES,
)
NUMERIC_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in CATEGORICAL_FEATURES
)


def get_extra_features(features: Sequence[str]) -> tuple[str, ...]:
    """Return the features not in `MODEL_FEATURES`, which come from extra columns of the transfer log."""
    return tuple(name for name in features if name not in MODEL_FEATURES)


def derive_model_features(df: DataFrame) -> DataFrame:
    """Derive model features from transfers enriched with account profiles.

    Fills null profiles (accounts with no history) with zeros and adds z-scores, ratios and calendar features.
    """
    amount = F.col("amount")
    derived = calendar_features(F.col("event_time"))
    for role in (SENDER, RECIPIENT):
        count, mean, std = map(role.statistic, ("count", "mean", "std"))
        derived[f"{role.prefix}_z_score"] = z_score(amount, count, mean, std)
        derived[f"{role.prefix}_amount_ratio"] = amount_ratio(amount, count, mean)
    filled = df.fillna(
        0, [*SENDER.columns, *RECIPIENT.columns, *PAYMENT_COLUMNS, PAIR_COUNT]
    )
    return filled.withColumns(derived)
