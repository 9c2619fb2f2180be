"""Ratios and amount comparisons that are safe for nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to a mean or standard deviation to avoid dividing by zero.
EPSILON = 1e-6


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def z_score(amount: Column, count: Column, mean: Column, std: Column) -> Column:
    """Return the z-score of ``amount`` against its history, or 0 if there is no history.

    The score is deliberately not clipped: if the history has zero variance, any different amount should be an outlier.
    """
    return F.when(count > 0, ratio(amount - mean, std + EPSILON)).otherwise(0.0)


def amount_ratio(amount: Column, count: Column, mean: Column) -> Column:
    """Return the ratio of ``amount`` to the historical mean, or 0 if there is no history."""
    return F.when(count > 0, ratio(amount, mean + EPSILON)).otherwise(0.0)


def signed_log(value: Column) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, which compresses heavy tails on both sides of 0."""
    return F.signum(value) * F.log1p(F.abs(value))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
