"""Target encoding: categories become smoothed fraud rates, which trees can split on at any cardinality.

Rates are joined from lookup tables, so no dictionary of accounts is held in memory. To avoid target leakage,
a training row must not be encoded from its own label; both time-ordered and out-of-fold encoding ensure this.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitwatch.frames import union_all
from remitwatch.functions.clock import to_epoch_micros
from remitwatch.functions.summaries import total
from remitwatch.operators.inputs import LABEL
from remitwatch.operators.running import (
    POSITION,
    Events,
    attach_prior_summaries,
    attach_prior_sums,
)
from remitwatch.operators.skew import salted_left_join, join_stored_tables
from remitwatch.storage import read_json, store, write_json

FOLDS = 4
FOLD_PRIOR_WEIGHT = 10.0


@dataclass(frozen=True)
class Prior:
    """A smoothing prior: the rate for unseen values and its weight as a pseudo-count of rows."""

    rate: float
    weight: float


ORDERED_PRIOR = Prior(rate=0.05, weight=1.0)


def encoded_name(column: str) -> str:
    return f"{column}_encoded"


def _smoothed_rate(
    fraud_count: Column,
    row_count: Column,
    prior_rate: Column | float,
    prior_weight: float,
) -> Column:
    return (fraud_count + prior_weight * prior_rate) / (row_count + prior_weight)


@dataclass(frozen=True)
class CategoryRates:
    """Fraud rates fitted on the full training set, used to encode rows at inference time.

    In ``table``, ``category`` holds the name of the column that contains the row's categorical value.
    """

    table: DataFrame
    columns: Sequence[str]
    prior: Prior

    @classmethod
    def learn(
        cls, train_df: DataFrame, columns: Sequence[str], prior: Prior
    ) -> "CategoryRates":
        rate = _smoothed_rate(
            F.sum(LABEL), F.count("*"), prior.rate, prior.weight
        ).alias("rate")
        tables = (
            train_df.groupBy(column).agg(rate, F.lit(column).alias("category"))
            for column in columns
        )
        return cls(union_all(tables), columns, prior)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add an encoded column per categorical column. Values unseen in training get the prior rate."""
        lookups = []
        for column in self.columns:
            rates = self.table.where(F.col("category") == column)
            lookups.append(
                (
                    rates.select(column, F.col("rate").alias(encoded_name(column))),
                    [column],
                )
            )
        return join_stored_tables(df, *lookups).fillna(
            self.prior.rate, list(map(encoded_name, self.columns))
        )

    def save(self, path: str) -> "CategoryRates":
        """Overwrite the rates at ``path`` and return an instance backed by the saved table."""
        table = store(self.table, path, ["category"])
        metadata = {
            "columns": list(self.columns),
            "prior": vars(self.prior),
            "schema": table.schema.toDDL(),
        }
        write_json(table.sparkSession, f"{path}/_rates.json", metadata)
        return CategoryRates(table, self.columns, self.prior)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryRates":
        metadata = read_json(spark, f"{path}/_rates.json")
        return cls(
            spark.read.schema(metadata["schema"]).parquet(path),
            metadata["columns"],
            Prior(**metadata["prior"]),
        )


def encode_in_time_order(
    df: DataFrame,
    history_df: DataFrame,
    columns: Sequence[str],
    prior: Prior = ORDERED_PRIOR,
) -> DataFrame:
    """Target-encode each row using only strictly earlier rows of ``history_df``, which may be ``df`` itself."""
    time, sums, rates = F.col("event_time"), {}, {}
    for column in columns:
        fraud_col = f"_{column}_frauds"
        count_col = f"_{column}_seen"
        sums[column] = {fraud_col: F.col(LABEL), count_col: F.lit(1)}
        rates[encoded_name(column)] = _smoothed_rate(
            F.col(fraud_col), F.col(count_col), prior.rate, prior.weight
        )
    if history_df is df:
        with_counts = attach_prior_sums(df, to_epoch_micros(time), sums)
    else:
        with_position = history_df.withColumn(POSITION, time)
        histories = []
        for column, values in sums.items():
            events = with_position.withColumns(values).select(column, POSITION, *values)
            histories.append(
                Events(
                    events,
                    [column],
                    dict.fromkeys(values, total),
                    sources=[with_position],
                )
            )
        with_counts = attach_prior_summaries(df, time, *histories)
    return with_counts.withColumns(rates).select(*df.columns, *rates)


def encode_out_of_fold(
    train_df: DataFrame,
    columns: Sequence[str],
    row_key: Column,
    folds: int = FOLDS,
    weight: float = FOLD_PRIOR_WEIGHT,
) -> tuple[DataFrame, Prior]:
    """Target-encode each training row from the other folds. A row's fold is ``row_key`` modulo ``folds``.

    Also returns the prior over all folds, for encoding rows at inference time.
    """
    with_fold = train_df.withColumn("_fold", F.pmod(row_key, F.lit(folds)).cast("int"))
    count_exprs = [F.sum(LABEL).alias("frauds"), F.count("*").alias("seen")]
    fold_counts = with_fold.groupBy("_fold").agg(*count_exprs).collect()

    def fraud_rate_excluding(fold: int | None) -> float:
        other_folds = [row for row in fold_counts if row["_fold"] != fold]
        return sum(row.frauds for row in other_folds) / max(
            1, sum(row.seen for row in other_folds)
        )

    fold_prior = F.get(
        F.lit([fraud_rate_excluding(fold) for fold in range(folds)]), "_fold"
    )
    lookups = []
    for column in columns:
        window = Window.partitionBy(column)
        fraud_count, row_count = (
            F.sum(name).over(window) - F.col(name) for name in ("frauds", "seen")
        )
        rate = _smoothed_rate(fraud_count, row_count, fold_prior, weight).alias(
            encoded_name(column)
        )
        join_keys = [column, "_fold"]
        lookups.append(
            (
                with_fold.groupBy(*join_keys)
                .agg(*count_exprs)
                .select(*join_keys, rate),
                join_keys,
            )
        )
    return salted_left_join(with_fold, *lookups).drop("_fold"), Prior(
        fraud_rate_excluding(None), weight
    )
