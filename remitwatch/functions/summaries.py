"""Mergeable summaries (partial aggregates) whose merge is commutative and associative.

Associativity lets profiles, running histories and incremental stores share one definition.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Combiner:
    """Merges a summary column by applying ``finish`` to built-in ``aggregates``, which also work over a window."""

    aggregates: Callable[[Column], Sequence[Column]]
    finish: Callable[..., Column] = lambda x: x

    def __call__(self, summary: Column) -> Column:
        return self.finish(*self.aggregates(summary))


def merge_summaries(combiners: Mapping[str, Combiner]) -> list[Column]:
    """Build aggregate expressions that merge each column with its combiner, preserving the column name."""
    return [combiner(F.col(name)).alias(name) for name, combiner in combiners.items()]


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _moments_struct(
    count: Column, amount_sum: Column, mean: Column, m2: Column
) -> Column:
    """Build a moments struct. ``m2``, stored as ``squares``, is the sum of squared deviations from ``mean``."""
    return F.struct(
        count.alias("count"),
        amount_sum.alias("sum"),
        mean.alias("mean"),
        m2.alias("squares"),
    )


def single_value_moments(amount: Column) -> Column:
    return _moments_struct(F.lit(1).cast("bigint"), amount, amount, F.lit(0.0))


def aggregate_moments(amount: Column) -> Column:
    """Aggregate a group's amounts into a moments struct.

    If all amounts are equal, the mean is exactly that value and the variance is exactly zero. A z-score divides
    by the standard deviation plus 1e-6, which would otherwise amplify floating-point error a million times.
    """
    count = F.count(amount)
    amount_sum = F.sum(amount)
    min_amount = F.min(amount)
    is_constant = min_amount == F.max(amount)
    mean = F.when(is_constant, min_amount).otherwise(F.try_divide(amount_sum, count))
    return _moments_struct(
        count,
        amount_sum,
        mean,
        F.when(is_constant, 0.0).otherwise(F.var_pop(amount) * count),
    )


def _moment_aggregates(part: Column) -> list[Column]:
    count = part["count"]
    amount_sum = part["sum"]
    mean = part["mean"]
    sums = [F.sum(count), F.sum(amount_sum), F.sum(part["squares"])]
    return [
        *sums,
        F.min(mean),
        F.max(mean),
        F.regr_sxy(mean, amount_sum),
        F.regr_sxy(mean, count),
    ]


def _merge_moments(
    count: Column,
    amount_sum: Column,
    within: Column,
    least: Column,
    most: Column,
    with_sum: Column,
    with_count: Column,
) -> Column:
    """Merge moments by adding the between-group sum of squares to the within-group sum of squares.

    The between-group term is ``sum(n_i * (mean_i - mean)^2)``. Spark has no weighted variance, and expanding
    the square would cause catastrophic cancellation for large, similar amounts. It is computed instead as
    ``S(mean_i, sum_i) - mean * S(mean_i, n_i)``, where S is the sum of products of deviations (``regr_sxy``),
    which is numerically stable in Spark.
    """
    mean = F.try_divide(amount_sum, count)
    equal_means = least == most
    between = F.when(equal_means, 0.0).otherwise(
        F.greatest(with_sum - mean * with_count, F.lit(0.0))
    )
    return _moments_struct(
        count, amount_sum, F.when(equal_means, least).otherwise(mean), within + between
    )


total = Combiner(lambda summary: [F.sum(summary)], _or_zero)
min_combiner = Combiner(lambda summary: [F.min(summary)])
max_combiner = Combiner(lambda summary: [F.max(summary)])
moments_combiner = Combiner(_moment_aggregates, _merge_moments)


def amount_statistics(moments: Column, prefix: str) -> dict[str, Column]:
    """Derive the count, mean, sum and sample standard deviation from ``moments``. Undefined values are 0."""
    count = moments["count"]
    return {
        f"{prefix}_count": _or_zero(count),
        f"{prefix}_mean": _or_zero(moments["mean"]),
        f"{prefix}_sum": _or_zero(moments["sum"]),
        f"{prefix}_std": F.when(
            count > 1, F.sqrt(moments["squares"] / (count - 1))
        ).otherwise(0.0),
    }
