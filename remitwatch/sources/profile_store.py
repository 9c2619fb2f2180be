"""Sender or recipient profiles, updated incrementally on each commit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.frames import union_all
from remitwatch.functions.summaries import max_combiner, aggregate_moments
from remitwatch.operators.profiles import PAIR_KEYS, AccountRole
from remitwatch.sources.incremental import SeenKeys, SummaryTable


@dataclass(frozen=True)
class ProfileStore:
    """A profile table with one row per account, including the maximum of the ``latest`` column over its transfers.

    Previously seen sender-recipient pairs are stored in a separate table. This keeps the distinct count exact
    without storing a set of counterparties in each row, which would grow unbounded for high-volume accounts.
    """

    spark: SparkSession
    path: str
    role: AccountRole
    latest: str

    @property
    def _accounts(self) -> SummaryTable:
        role = self.role
        combiners = {**role.combiners, "latest": max_combiner}
        return SummaryTable(
            self.spark, f"{self.path}/accounts", [role.account], combiners
        )

    def exists(self) -> bool:
        return self._accounts.exists()

    def add(self, commit_id: int, transfers_df: DataFrame) -> None:
        role = self.role
        seen_pairs = SeenKeys(self.spark, f"{self.path}/pairs", PAIR_KEYS)
        new_pairs_df = seen_pairs.first_seen(
            commit_id, transfers_df.select(*PAIR_KEYS).distinct()
        )
        amount_stats_df = transfers_df.groupBy(role.account).agg(
            aggregate_moments(F.col("amount")).alias(role.prefix),
            F.max(self.latest).alias("latest"),
        )
        partner_increments_df = new_pairs_df.select(
            role.account, F.lit(1).alias(role.partners)
        )
        self._accounts.upsert(
            commit_id, union_all([amount_stats_df, partner_increments_df])
        )

    def read(self) -> DataFrame:
        return self.role.unpack(self._accounts.read()).select(
            self.role.account, *self.role.columns, "latest"
        )
