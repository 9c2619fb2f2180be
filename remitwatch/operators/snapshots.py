"""Model features computed from history snapshots that predate the rows being scored."""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.errors import DataError, LeakageError
from remitwatch.frames import parallel_map, run_concurrently, union_all
from remitwatch.operators.inputs import derive_model_features
from remitwatch.operators.periods import PeriodCutoffs, is_before
from remitwatch.operators.profiles import (
    PAIR_KEYS,
    PAYER,
    RECIPIENT,
    SENDER,
    count_pairs,
    summarise_pairs,
    profile_accounts,
    profile_payers,
)
from remitwatch.operators.skew import (
    KeyedFrame,
    repartition_with_salt,
    salted_left_join,
    scaled_shuffle_partitions,
    estimate_size,
)
from remitwatch.storage import materialize


@dataclass(frozen=True)
class ProfileSnapshot:
    """Sender, recipient, payer and pair profiles computed from a history."""

    senders: DataFrame
    recipients: DataFrame
    payers: DataFrame
    pairs: DataFrame
    by: tuple[str, ...] = ()

    @property
    def tables(self) -> list[KeyedFrame]:
        """The profile tables and their join keys, ordered so that the two with the same keys are adjacent.

        Sorting is only fast on a high-cardinality leading key, so account columns come first. The last joins lead
        with ``by``, which leaves the rows in the order needed to write a table partitioned by those columns.
        """
        return [
            # There are nearly as many pairs as transfers, but Spark underestimates the size from compressed files.
            (self.pairs.hint("merge"), [*PAIR_KEYS, *self.by]),
            (self.recipients, [RECIPIENT.account, *self.by]),
            (self.senders, [*self.by, SENDER.account]),
            (self.payers, [*self.by, PAYER.account]),
        ]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add all model features to ``df``, preserving its rows and columns."""
        return derive_model_features(salted_left_join(df, *self.tables))


@dataclass(frozen=True)
class Summary:
    """Aggregated history: one row per pair and one per payer, each with its latest ``event_time``."""

    pairs: DataFrame
    payers: DataFrame
    by: tuple[str, ...] = ()

    def stored(self) -> "Summary":
        """Materialize the summary, so that three profiles and the leakage check share a single scan of each log."""
        spark = self.pairs.sparkSession
        tables = parallel_map(
            spark, partial(materialize, purpose="summary"), [self.pairs, self.payers]
        )
        return Summary(*tables, self.by)

    def require_earlier_than(self, df: DataFrame) -> None:
        """Raise `LeakageError` if either log has an event at or after the earliest event in ``df``."""
        logs = {"transfers": self.pairs, "payments": self.payers}
        sources = {"rows": df, **logs}
        times_df = union_all(
            source.select(*self.by, F.col("event_time").alias(name))
            for name, source in sources.items()
        )
        overlaps_df = times_df.groupBy(*self.by).agg(
            *((F.max(name) >= F.min("rows")).alias(name) for name in logs)
        )
        overlap = overlaps_df.where(F.greatest(*logs)).first()
        if overlap:
            names = " and ".join(name for name in logs if overlap[name])
            raise LeakageError(
                f"The history of {names} reaches the earliest time of the rows it serves"
            )

    def snapshot(self) -> ProfileSnapshot:
        return ProfileSnapshot(
            senders=profile_accounts(self.pairs, SENDER, self.by),
            recipients=profile_accounts(self.pairs, RECIPIENT, self.by),
            payers=self.payers.drop("event_time"),
            pairs=count_pairs(self.pairs.drop("event_time")),
            by=self.by,
        )


@dataclass(frozen=True)
class History:
    """Cleaned transfer and payment logs. If ``by`` is set, each group is treated as a separate history."""

    transfers: DataFrame
    payments: DataFrame
    by: tuple[str, ...] = ()

    @property
    def logs(self) -> dict[str, DataFrame]:
        return {"transfers": self.transfers, "payments": self.payments}

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "History":
        return History(transform(self.transfers), transform(self.payments), self.by)

    def before(self, cutoff: datetime) -> "History":
        return self.map(lambda df: df.where(is_before(cutoff)))

    def sized(self) -> AbstractContextManager[None]:
        """Return a `scaled_shuffle_partitions` context for the combined row count of both logs."""
        return scaled_shuffle_partitions(
            self.transfers.sparkSession,
            union_all(df.select() for df in self.logs.values()).count(),
        )

    def by_user(self) -> "History":
        """Repartition both logs by user with salting, to shuffle them once instead of every period's summaries."""
        transfers_df, payments_df = run_concurrently(
            self.transfers.sparkSession,
            lambda: repartition_with_salt(self.transfers, "user_id", "recipient_id"),
            lambda: repartition_with_salt(self.payments, "user_id", "merchant_id"),
        )
        return History(transfers_df, payments_df, self.by)

    def before_each(self, period_starts: Mapping[str, datetime]) -> "History":
        """Return one history per ``period``, containing the rows before that period's start."""
        periods = F.array(
            *(
                F.when(is_before(start), period)
                for period, start in period_starts.items()
            )
        )
        logs = self.before(max(period_starts.values())).logs.values()
        exploded_logs = (
            df.withColumn("period", F.explode(periods)).dropna(subset="period")
            for df in logs
        )
        return History(*exploded_logs, (*self.by, "period"))

    def concerning(self, df: DataFrame) -> "History":
        """Return a history with at least the rows needed to profile the accounts in ``df``.

        If the batch is small enough to broadcast, unrelated rows are filtered out before any shuffle.
        """
        if not estimate_size(df.select(*PAIR_KEYS)).fits_broadcast:
            return self
        senders_df = F.broadcast(
            df.select("user_id", F.lit(True).alias("_sends")).distinct()
        )
        recipients_df = F.broadcast(
            df.select("recipient_id", F.lit(True).alias("_receives")).distinct()
        )
        joined_df = self.transfers.join(senders_df, "user_id", "left").join(
            recipients_df, "recipient_id", "left"
        )
        transfers_df = joined_df.where(F.col("_sends") | F.col("_receives")).drop(
            "_sends", "_receives"
        )
        return History(
            transfers_df,
            self.payments.join(senders_df, "user_id", "left_semi"),
            self.by,
        )

    def require_rows(self) -> None:
        """Raise `DataError` if either log is empty."""
        for name, df in self.logs.items():
            if df.isEmpty():
                raise DataError(f"No {name} history lies before the rows to score")

    def summary(self) -> Summary:
        extra_aggs = [F.max("event_time").alias("event_time")]
        pairs_df = summarise_pairs(self.transfers, self.by, extra_aggs)
        payers_df = profile_payers(self.payments, self.by, extra_aggs)
        return Summary(pairs_df, payers_df, self.by)

    def snapshot(self) -> ProfileSnapshot:
        return self.summary().stored().snapshot()


def add_snapshot_features(df: DataFrame, history: History) -> DataFrame:
    """Add model features computed from ``history``. Raises `LeakageError` unless the history predates ``df``."""
    summary = history.summary().stored()
    _, features_df = run_concurrently(
        df.sparkSession,
        lambda: summary.require_earlier_than(df),
        lambda: summary.snapshot().attach(df),
    )
    return features_df


def build_period_features(logs: History, cutoffs: PeriodCutoffs) -> DataFrame:
    """Build features for the fit, validation and test transfers from the history before each period."""
    return add_snapshot_features(
        cutoffs.after_warmup(logs.transfers), logs.by_user().before_each(cutoffs.starts)
    )


def build_holdout_features(logs: History, cutoffs: PeriodCutoffs) -> DataFrame:
    """Build features for the test transfers only, using the warm-up, fit and validation periods as history."""
    return add_snapshot_features(
        logs.transfers.where(~is_before(cutoffs.test_start)),
        logs.before(cutoffs.test_start),
    )


def get_min_event_time(df: DataFrame) -> datetime | None:
    return df.agg(F.min("event_time")).first()[0]


def get_max_event_time(df: DataFrame) -> datetime | None:
    return df.agg(F.max("event_time")).first()[0]


def get_history_before_batch(logs: History, batch_df: DataFrame) -> History:
    """Return the history before the batch's first transfer. Raises if the batch or either log's history is empty."""
    batch_start = get_min_event_time(batch_df)
    if batch_start is None:
        raise DataError("The batch has no clean row")
    history = logs.before(batch_start)
    history.require_rows()
    return history


def build_batch_features(batch_df: DataFrame, logs: History) -> DataFrame:
    """Build features for a batch of new transfers from the history before it."""
    return (
        get_history_before_batch(logs, batch_df)
        .concerning(batch_df)
        .snapshot()
        .attach(batch_df)
    )
