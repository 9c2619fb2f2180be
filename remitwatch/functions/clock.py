"""Date and time expressions on wall-clock timestamps, independent of the session time zone."""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SATURDAY = 5


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain `F.lit` would apply the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def time_array(timestamps: Sequence[datetime]) -> Column:
    """Build a constant ``timestamp_ntz`` array from ``timestamps``."""
    timestamps_json = json.dumps([timestamp.isoformat() for timestamp in timestamps])
    return F.from_json(F.lit(timestamps_json), "array<string>").cast(
        "array<timestamp_ntz>"
    )


def day_of(timestamp: Column) -> Column:
    return timestamp.cast("date")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(day_of(timestamp), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(day_of(timestamp), "month")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def seconds_since(timestamp: Column, start: datetime) -> Column:
    return (timestamp - time_literal(start)).cast("decimal(18, 6)").cast("double")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return (
        (timestamp - time_literal(datetime(1970, 1, 1))).cast("decimal(18, 6)")
        * 1_000_000
    ).cast("bigint")


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Extract the hour (0-23), day of week (Monday is 0), month (1-12) and a 0/1 weekend flag."""
    weekday = F.weekday(timestamp)
    return {
        "hour": F.hour(timestamp),
        "dayofweek": weekday,
        "month": F.month(timestamp),
        "is_weekend": (weekday >= SATURDAY).cast("int"),
    }
