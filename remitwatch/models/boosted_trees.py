"""The fraud classifier: gradient-boosted trees on numeric and target-encoded categorical features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.errors import DataError
from remitwatch.frames import run_concurrently
from remitwatch.functions.decisions import is_alert
from remitwatch.models.boosting import boost, boost_each
from remitwatch.models.stored_trees import StoredTrees
from remitwatch.operators.encoding import (
    ORDERED_PRIOR,
    CategoryRates,
    encode_in_time_order,
    encoded_name,
)
from remitwatch.operators.inputs import CATEGORICAL_FEATURES, LABEL, MODEL_FEATURES
from remitwatch.operators.skew import PIECES_PER_TASK, scaled_shuffle_partitions
from remitwatch.settings import TreeSettings
from remitwatch.storage import new_scratch_path, quoted

SCORE = "fraud_score"
DECISION = "is_fraud_pred"
VALUES = "_values"

# Training scans the data once per tree level, so partitions must amortise task overhead but still fit in the cache.
_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 1_000_000

_MAX_FLOAT32 = 3.4e38


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise DataError(f"The feature table lacks the columns {missing}")


def _values(features: Sequence[str]) -> Column:
    """Assemble the features into a float32 array, in the given order.

    Single precision drops the low-order bits of sums, which vary with summation order.
    """
    names = (
        encoded_name(name) if name in CATEGORICAL_FEATURES else name
        for name in features
    )
    # Clipping each column separately would generate a method too large for the JVM to compile.
    values = F.array(*names)
    max_value = F.lit(_MAX_FLOAT32)
    clipped = F.transform(
        values,
        lambda value: F.greatest(F.least(value, max_value), -max_value).cast("float"),
    )
    # `transform` is interpreted, so apply it only to rows that need it. Any null element makes the last check null.
    in_range = (
        (F.array_min(values) >= -max_value)
        & (F.array_max(values) <= max_value)
        & ~F.array_contains(values, max_value)
    )
    return F.when(in_range, values.cast("array<float>")).otherwise(clipped)


@dataclass(frozen=True)
class FraudModel:
    """A fitted tree ensemble with its feature names and per-category fraud rates.

    ``folder`` is set when the model is loaded from storage.
    """

    inputs: Sequence[str]
    rates: CategoryRates
    trees: StoredTrees
    settings: TreeSettings
    folder: str | None = None

    def with_values(self, df: DataFrame) -> DataFrame:
        """Add the feature array column. Features are matched by name; a missing one raises `DataError`."""
        require_columns(df, self.inputs)
        return self.rates.encode(df).select(
            *map(quoted, df.columns), _values(self.inputs).alias(VALUES)
        )

    def score_values(self, df: DataFrame) -> DataFrame:
        """Add the fraud probability to the output of `with_values`."""
        return df.withColumn(SCORE, self.trees.paths.probability(F.col(VALUES)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the fraud probability to ``df``. Unseen accounts and currencies are scored too."""
        return self.score_values(self.with_values(df)).drop(VALUES)


def apply_threshold(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add the 0/1 alert decision."""
    return scored_df.withColumn(DECISION, is_alert(F.col(SCORE), threshold).cast("int"))


def _repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition evenly, with each row's partition and position determined only by the data values.

    Split candidates are sampled by partition and position, so this makes training reproducible regardless
    of storage layout. Duplicate rows are shuffled as counts, split into small chunks to avoid skew.
    """
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _MIN_ROWS_PER_TASK),
    )
    num_partitions = max(parallelism, math.ceil(row_count / _MAX_ROWS_PER_TASK))
    chunk_size = F.lit(math.ceil(row_count / num_partitions / PIECES_PER_TASK))
    start, count = F.col("_first"), F.col("count")
    chunks = (
        df.groupBy(VALUES, LABEL)
        .count()
        .withColumn("_first", F.explode(F.sequence(F.lit(1), count, chunk_size)))
    )
    partitioned = chunks.repartition(
        num_partitions, VALUES, start
    ).sortWithinPartitions(VALUES, LABEL)
    copy_index = F.explode(F.sequence(start, F.least(start + chunk_size - 1, count)))
    return partitioned.withColumn("_copy", copy_index).select(VALUES, LABEL)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data that can be reused to fit multiple models."""

    rows: DataFrame
    size: int
    rates: CategoryRates
    inputs: Sequence[str]

    @classmethod
    def prepare(
        cls, train_df: DataFrame, extra_features: Sequence[str] = ()
    ) -> "TrainingSet":
        """Target-encode each row using only earlier training rows, and fit the category rates used for inference."""
        features = (*MODEL_FEATURES, *extra_features)
        require_columns(train_df, [LABEL, "event_time", *features])
        row_count = train_df.count()
        if row_count == 0:
            raise DataError("The fit period has no rows")
        # Numeric features are shuffled once per categorical column; packing them as float32 halves their size.
        numeric_cols = [name for name in features if name not in CATEGORICAL_FEATURES]
        packed = train_df.select(
            *CATEGORICAL_FEATURES,
            "event_time",
            LABEL,
            _values(numeric_cols).alias(VALUES),
        )
        values = (
            (
                F.get(VALUES, numeric_cols.index(name))
                if name in numeric_cols
                else F.col(encoded_name(name)).cast("float")
            )
            for name in features
        )
        spark = train_df.sparkSession
        rates_path = new_scratch_path(spark, "rates")
        with scaled_shuffle_partitions(spark, row_count):
            rates, encoded = run_concurrently(
                spark,
                lambda: CategoryRates.learn(
                    train_df, CATEGORICAL_FEATURES, ORDERED_PRIOR
                ).save(rates_path),
                lambda: encode_in_time_order(packed, packed, CATEGORICAL_FEATURES),
            )
            df = _repartition_deterministically(
                encoded.select(F.array(*values).alias(VALUES), LABEL), row_count
            ).checkpoint()
        return cls(df, row_count, rates, features)

    def fit(
        self,
        settings: TreeSettings = TreeSettings(),
        features: Sequence[str] | None = None,
    ) -> FraudModel:
        """Fit on all rows with log loss, without class weights or early stopping. Uses all features by default."""
        features = features or self.inputs
        selected = F.array(
            *(F.get(VALUES, self.inputs.index(name)) for name in features)
        )
        df = (
            self.rows
            if tuple(features) == tuple(self.inputs)
            else self.rows.select(selected.alias(VALUES), LABEL)
        )
        return FraudModel(
            tuple(features), self.rates, boost(df, self.size, settings), settings
        )

    def fit_each(self, grid: Sequence[TreeSettings]) -> list[FraudModel]:
        """Like `fit` for each grid entry, but sharing every scan. Entries must have the same seed and tree count."""
        fitted = boost_each(self.rows, self.size, grid)
        return [
            FraudModel(tuple(self.inputs), self.rates, trees, settings)
            for trees, settings in zip(fitted, grid)
        ]
