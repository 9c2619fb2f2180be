"""Aggregate profiles of senders, recipients, payers and directed pairs.

Transfers are pre-aggregated by pair. This distributes a hot account across its counterparties and reduces each
exact distinct count to a plain count of pairs. Amounts are aggregated across currencies without conversion.
``group_cols`` adds grouping columns, so that one pass can profile several historical snapshots.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.arithmetic import ratio
from remitwatch.functions.summaries import (
    Combiner,
    amount_statistics,
    moments_combiner,
    aggregate_moments,
    total,
)
from remitwatch.operators.skew import PIECE, get_salt_columns

PAIR_KEYS = ("user_id", "recipient_id")
PAIR_COUNT = "pairs_p2p_count"


@dataclass(frozen=True)
class AccountRole:
    """The ID column and profile column names for an account role (sender, recipient or payer)."""

    account: str
    prefix: str
    partners: str

    @property
    def columns(self) -> list[str]:
        return [
            *(f"{self.prefix}_{name}" for name in ("count", "mean", "sum", "std")),
            self.partners,
        ]

    @property
    def combiners(self) -> dict[str, Combiner]:
        """Combiners for merging partial profiles. Each counterparty must be counted in only one partial profile."""
        return {self.prefix: moments_combiner, self.partners: total}

    def statistic(self, name: str) -> Column:
        return F.col(f"{self.prefix}_{name}")

    def unpack(self, df: DataFrame) -> DataFrame:
        """Replace the moments struct named by ``prefix`` with count, mean, sum and standard deviation columns."""
        return df.withColumns(amount_statistics(F.col(self.prefix), self.prefix)).drop(
            self.prefix
        )


SENDER = AccountRole("user_id", "sender_p2p", "sender_unique_recipients")
RECIPIENT = AccountRole("recipient_id", "recipient_p2p", "recipient_unique_senders")
PAYER = AccountRole("user_id", "sender_trans", "sender_unique_merchant")

SUCCESSES = "_successes"
SUCCESS_RATE = "trans_success_rate"
COUNTRIES = "trans_unique_countries"
PAYER_COMBINERS = {**PAYER.combiners, SUCCESSES: total, COUNTRIES: total}
PAYMENT_COLUMNS = [*PAYER.columns, SUCCESS_RATE, COUNTRIES]


def summarise_pairs(
    transfers: DataFrame,
    group_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the amount moments (``amounts``) and any ``extra_aggs`` for each directed pair."""
    pairs = transfers.groupBy(*group_cols, *PAIR_KEYS, *get_salt_columns(transfers))
    return pairs.agg(
        aggregate_moments(F.col("amount")).alias("amounts"), *extra_aggs
    ).drop(PIECE)


def count_pairs(pairs: DataFrame) -> DataFrame:
    """Extract each pair's transfer count from the output of `summarise_pairs`."""
    return pairs.withColumn(PAIR_COUNT, F.col("amounts.count")).drop("amounts")


def profile_accounts(
    pairs: DataFrame, role: AccountRole, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build sender or recipient profiles from the output of `summarise_pairs`."""
    accounts = pairs.groupBy(*group_cols, role.account).agg(
        moments_combiner(F.col("amounts")).alias(role.prefix),
        F.count("*").alias(role.partners),
    )
    return role.unpack(accounts).select(*group_cols, role.account, *role.columns)


def profile_amounts(df: DataFrame, role: AccountRole) -> DataFrame:
    """Compute only the amount statistics per account, which takes one fewer shuffle than a full profile."""
    return role.unpack(
        df.groupBy(role.account).agg(
            aggregate_moments(F.col("amount")).alias(role.prefix)
        )
    )


def profile_payers(
    payments: DataFrame,
    group_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Build payer profiles with any ``extra_aggs``. Failed payments are included in every aggregate."""
    payers = payments.groupBy(*group_cols, PAYER.account).agg(
        aggregate_moments(F.col("amount")).alias(PAYER.prefix),
        F.count_distinct("merchant_id").alias(PAYER.partners),
        F.sum("transaction_successful").alias(SUCCESSES),
        F.count_distinct("country").alias(COUNTRIES),
        *extra_aggs,
    )
    profiles = unpack_payers(payers)
    return profiles.select(*profiles.drop(*PAYMENT_COLUMNS).columns, *PAYMENT_COLUMNS)


def unpack_payers(df: DataFrame) -> DataFrame:
    """Replace the `PAYER_COMBINERS` summary columns with `PAYMENT_COLUMNS`."""
    return (
        PAYER.unpack(df)
        .withColumn(SUCCESS_RATE, ratio(SUCCESSES, PAYER.statistic("count")))
        .drop(SUCCESSES)
    )


def profile_all_roles(transfers: DataFrame, payments: DataFrame) -> DataFrame:
    """Join sender, recipient and payer profiles into one row per ``account_id``, filling missing roles with zeros."""
    pairs = summarise_pairs(transfers)
    senders = profile_accounts(pairs, SENDER).withColumnRenamed(
        SENDER.account, "account_id"
    )
    recipients = profile_accounts(pairs, RECIPIENT).withColumnRenamed(
        RECIPIENT.account, "account_id"
    )
    payers = profile_payers(payments).withColumnRenamed(PAYER.account, "account_id")
    return (
        senders.join(recipients, "account_id", "full")
        .join(payers, "account_id", "full")
        .fillna(0)
    )
