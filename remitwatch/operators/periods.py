"""Chronological split into warm-up, fit, validation and test periods."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.errors import DataError
from remitwatch.functions.clock import time_literal
from remitwatch.operators.chronology import TimeHistogram
from remitwatch.settings import SplitSettings

WARMUP, FIT, VALIDATION, TEST = PERIODS = ("warmup", "fit", "validation", "test")


@dataclass(frozen=True)
class PeriodCutoffs:
    """Period start times. A timestamp equal to a cutoff belongs to the later period, so a period can be empty."""

    transfer_rows: int
    train_rows: int
    fit_start: datetime
    validation_start: datetime
    test_start: datetime

    @property
    def starts(self) -> dict[str, datetime]:
        """The start time of each period after warm-up."""
        return {
            FIT: self.fit_start,
            VALIDATION: self.validation_start,
            TEST: self.test_start,
        }

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``period`` column to a transfer or payment log."""
        period = (
            F.when(is_before(self.fit_start), WARMUP)
            .when(is_before(self.validation_start), FIT)
            .when(is_before(self.test_start), VALIDATION)
            .otherwise(TEST)
        )
        return df.withColumn("period", period)

    def after_warmup(self, df: DataFrame) -> DataFrame:
        """Return the fit, validation and test rows, with their ``period``."""
        return self.label(df.where(~is_before(self.fit_start)))


def is_before(cutoff: datetime) -> Column:
    return F.col("event_time") < time_literal(cutoff)


def filter_by_period(df: DataFrame, *periods: str) -> DataFrame:
    return df.where(F.col("period").isin(*periods))


def find_period_cutoffs(
    transfers: DataFrame, split: SplitSettings = SplitSettings()
) -> PeriodCutoffs:
    """Compute exact period cutoffs for a validated transfer log. Each cutoff is an event time from the log."""
    histogram = TimeHistogram(transfers)
    if histogram.size == 0:
        raise DataError("The transfer log has no clean row to split")
    train_end = int(histogram.size * split.train_share)
    # Ties at the validation cutoff shift the warm-up cutoff slightly. Looking up its estimated rank
    # in the same passes usually lets the second lookup finish without another scan.
    validation, test, _ = histogram.instants_at(
        [
            train_end,
            int(histogram.size * split.share_before_test),
            int(train_end * split.warmup_share),
        ]
    )
    (fit,) = histogram.instants_at([int(validation.earlier_rows * split.warmup_share)])
    return PeriodCutoffs(
        histogram.size, validation.earlier_rows, fit.time, validation.time, test.time
    )
