"""Feature health checks per period: coverage, drift, predictive power and staleness."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitwatch.functions.arithmetic import EPSILON
from remitwatch.operators.inputs import LABEL, NUMERIC_FEATURES
from remitwatch.operators.periods import (
    FIT,
    TEST,
    VALIDATION,
    find_period_cutoffs,
    is_before,
)
from remitwatch.operators.profiles import PAIR_COUNT, PAYER, RECIPIENT, SENDER
from remitwatch.operators.ranking import ALL_ROWS, summary_curve
from remitwatch.operators.snapshots import build_holdout_features, build_period_features
from remitwatch.operators.timelines import features_at_own_time
from remitwatch.settings import SplitSettings
from remitwatch.sources.tables import read_history
from remitwatch.storage import materialize

# Relative and absolute tolerance for treating two computed values of a feature as equal.
_NOISE_TOLERANCE = 1e-4


@contextmanager
def _features(
    spark: SparkSession, data_dir: str, split: SplitSettings
) -> Iterator[DataFrame]:
    """Yield the features of all periods, with shuffle partitions scaled to the input size."""
    logs = read_history(spark, data_dir)
    with logs.sized():
        yield build_period_features(logs, find_period_cutoffs(logs.transfers, split))


def _unpivot_numeric_features(features_df: DataFrame) -> DataFrame:
    """Return one row per transfer and numeric feature, with the feature index in ``number``."""
    return features_df.select(
        "period",
        LABEL,
        F.posexplode(F.array(*NUMERIC_FEATURES)).alias("number", "value"),
    )


def _feature_name_column() -> Column:
    return F.get(F.lit(list(NUMERIC_FEATURES)), "number").alias("feature")


def cold_start_coverage(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Count the transfers whose features are zero-filled due to missing history, per period and label."""
    sent_count = SENDER.statistic("count")
    with _features(spark, data_dir, split) as features_df:
        coverage_df = features_df.groupBy("period", LABEL).agg(
            F.count("*").alias("transfer_count"),
            F.count_if(sent_count == 0).alias("unseen_sender"),
            F.count_if(sent_count == 1).alias("single_history_sender"),
            F.count_if(RECIPIENT.statistic("count") == 0).alias("unseen_recipient"),
            F.count_if(F.col(PAIR_COUNT) == 0).alias("unseen_pair"),
            F.count_if(PAYER.statistic("count") == 0).alias("no_payments"),
        )
        return materialize(coverage_df, "coverage")


def feature_drift(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Compute summary statistics per numeric feature and period, with the mean shift relative to the fit period."""
    aggs = [
        F.count("*").alias("row_count"),
        F.avg("value").alias("mean_value"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    with _features(spark, data_dir, split) as features_df:
        stats_df = materialize(
            _unpivot_numeric_features(features_df)
            .groupBy("number", "period")
            .agg(*aggs),
            "drift",
        )

    def get_fit_value(column: str) -> Column:
        return F.max(F.when(F.col("period") == FIT, F.col(column))).over(
            Window.partitionBy("number")
        )

    mean_shift = (F.col("mean_value") - get_fit_value("mean_value")) / (
        get_fit_value("std_value") + EPSILON
    )
    return stats_df.select(
        _feature_name_column(), "*", mean_shift.alias("mean_shift")
    ).drop("number")


def feature_separation(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Compute univariate ROC-AUC per numeric feature and period. Near 0.5 is weak; near 0 or 1 may indicate leakage.

    Values are rounded to three decimal places, so that floating-point noise does not break ties.
    """
    scaled = F.col("value") * 1000 + 0.5001
    quantized = F.when(F.abs(scaled) < 2.0**53, F.floor(scaled)).otherwise(scaled)
    keys = ["number", "period"]
    periods = F.lit([FIT, VALIDATION, TEST])
    with _features(spark, data_dir, split) as features_df:
        # Every feature value is grouped and sorted by period, which is cheaper on an integer than on a string.
        indexed_df = features_df.withColumn(
            "period", F.array_position(periods, F.col("period")).cast("int")
        )
        curve_df = summary_curve(
            _unpivot_numeric_features(indexed_df).withColumn("score", quantized), keys
        )
        metrics_df = materialize(
            curve_df.groupBy(*keys).agg(*ALL_ROWS.ranking()), "separation"
        )
    period_name = F.element_at(periods, F.col("period")).alias("period")
    return metrics_df.select(
        _feature_name_column(),
        period_name,
        "fraud_count",
        "legitimate_count",
        "roc_auc",
    )


def snapshot_staleness(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Measure how often and by how much each snapshot feature differs from its point-in-time value on the test set.

    If features are much staler for fraud than for legitimate transfers, snapshots should be refreshed more often.
    """
    logs = read_history(spark, data_dir)
    cutoffs = find_period_cutoffs(logs.transfers, split)
    feature_values = F.array(*NUMERIC_FEATURES)
    test_df = logs.transfers.where(~is_before(cutoffs.test_start))
    value_pairs = F.posexplode(F.arrays_zip("frozen", "fresh")).alias("number", "value")
    abs_diff = F.abs(F.col("value.fresh") - F.col("value.frozen"))
    is_stale = abs_diff > _NOISE_TOLERANCE * (1 + F.abs("value.fresh"))
    aggs = (
        F.count("*").alias("row_count"),
        F.count_if(is_stale).alias("stale_rows"),
        F.avg(abs_diff).alias("mean_gap"),
    )
    with logs.sized():
        snapshot_df = build_holdout_features(logs, cutoffs).select(
            "row_id", LABEL, feature_values.alias("frozen")
        )
        point_in_time_df = features_at_own_time(test_df, logs).select(
            "row_id", feature_values.alias("fresh")
        )
        staleness_df = (
            snapshot_df.join(point_in_time_df, "row_id")
            .select(LABEL, value_pairs)
            .groupBy("number", LABEL)
            .agg(*aggs)
        )
        return materialize(staleness_df, "staleness").select(
            _feature_name_column(), LABEL, "row_count", "stale_rows", "mean_gap"
        )
