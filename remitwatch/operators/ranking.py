"""Exact curves, thresholds and ranking metrics for any table with a binary label and a score.

Metrics are derived from the *threshold curve*: one row per group and distinct score (``threshold``), with the
label counts at that score and their cumulative sums in descending score order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.arithmetic import ratio, sum_if
from remitwatch.functions.decisions import (
    CONFUSION_COLUMNS,
    accuracy,
    compute_class_metrics,
    is_alert,
)
from remitwatch.functions.summaries import total
from remitwatch.operators.inputs import LABEL
from remitwatch.operators.periods import TEST, VALIDATION
from remitwatch.operators.running import POSITION, running_totals
from remitwatch.settings import RECALL_FLOOR
from remitwatch.storage import materialize


@dataclass(frozen=True)
class LabelCounts:
    """Column expressions for one set of label counts on a threshold curve and the metrics derived from them."""

    prefix: str = ""

    def of_row(self, condition: Column | bool = True) -> dict[str, Column]:
        return {
            f"{self.prefix}frauds": ((F.col(LABEL) == 1) & condition).cast("int"),
            f"{self.prefix}legitimate": ((F.col(LABEL) == 0) & condition).cast("int"),
        }

    @property
    def frauds(self) -> Column:
        return F.col(f"{self.prefix}frauds")

    @property
    def legitimate(self) -> Column:
        return F.col(f"{self.prefix}legitimate")

    @property
    def tp(self) -> Column:
        return F.col(f"{self.prefix}frauds_so_far")

    @property
    def fp(self) -> Column:
        return F.col(f"{self.prefix}legitimate_so_far")

    @property
    def precision(self) -> Column:
        return ratio(self.tp, self.tp + self.fp)

    @property
    def recall(self) -> Column:
        return ratio(self.tp, f"{self.prefix}frauds_overall")

    def ranking(self) -> list[Column]:
        """Build aggregates for class counts, ROC-AUC (null with only one class) and step-wise average precision."""
        fraud_count = total(self.frauds)
        legitimate_count = total(self.legitimate)
        concordant_pairs = F.sum(self.legitimate * (self.tp - self.frauds / 2))
        average_precision = ratio(F.sum(self.frauds * self.precision), fraud_count)
        return [
            (fraud_count + legitimate_count).alias("row_count"),
            fraud_count.alias("fraud_count"),
            legitimate_count.alias("legitimate_count"),
            F.try_divide(
                concordant_pairs, fraud_count.cast("double") * legitimate_count
            ).alias("roc_auc"),
            average_precision.alias("average_precision"),
        ]

    def confusion(self, threshold: float) -> list[Column]:
        """Build aggregates for the confusion matrix counts at ``threshold``."""
        alert = is_alert(F.col("threshold"), threshold)
        return [
            sum_if(~alert, self.legitimate).alias("tn"),
            sum_if(alert, self.legitimate).alias("fp"),
            sum_if(~alert, self.frauds).alias("fn"),
            sum_if(alert, self.frauds).alias("tp"),
        ]

    def best_point(
        self, recall_floor: Column | float, **extra_fields: Column
    ) -> Column:
        """Build an aggregate that selects the highest-precision point meeting ``recall_floor``.

        Ties go to the lowest threshold, and the result is null if the group has no fraud. Points with no fraud
        at their own score are skipped, since they cannot improve on the precision of the next higher threshold.
        """
        point = F.struct(
            self.precision.alias("precision"),
            F.col(POSITION),
            F.col("threshold"),
            self.recall.alias("recall"),
            *(value.alias(name) for name, value in extra_fields.items()),
        )
        return F.max(F.when((self.frauds > 0) & (self.recall >= recall_floor), point))


ALL_ROWS = LabelCounts()
ON_VALIDATION = LabelCounts("validation_")
ON_TEST = LabelCounts("test_")


def _build_threshold_curve(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    count_cols: Sequence[str],
    merged: bool = False,
) -> DataFrame:
    points = running_totals(df, keys, 0.0 - F.col(score), count_cols, merged)
    return points.withColumn("threshold", 0.0 - F.col(POSITION))


def score_curve(
    scored: DataFrame, keys: Sequence[str], score: str = "score"
) -> DataFrame:
    """Build the threshold curve for each group. Use `ALL_ROWS` to access its counts."""
    indicators = ALL_ROWS.of_row()
    return _build_threshold_curve(
        scored.withColumns(indicators), keys, score, list(indicators)
    )


def summary_curve(
    scored: DataFrame, keys: Sequence[str], score: str = "score"
) -> DataFrame:
    """Like `score_curve`, but materialize the per-score counts so that an expensive input is evaluated only once."""
    indicators = ALL_ROWS.of_row()
    per_score = scored.groupBy(*keys, F.col(score).cast("double").alias(score))
    summary = per_score.agg(
        *(F.sum(indicator).alias(name) for name, indicator in indicators.items())
    )
    return _build_threshold_curve(
        materialize(summary, "score-counts"), keys, score, list(indicators), merged=True
    )


def build_holdout_curve(
    scored: DataFrame, keys: Sequence[str], score: str = "score"
) -> DataFrame:
    """Build one curve over both ``holdout`` sets. Use `ON_VALIDATION` and `ON_TEST` to access its counts.

    The point selected on validation data already includes its test counts, which avoids a join.
    """
    holdout = F.col("holdout")
    indicators = ON_VALIDATION.of_row(holdout == VALIDATION) | ON_TEST.of_row(
        holdout == TEST
    )
    holdout_df = scored.where(holdout.isin(VALIDATION, TEST))
    return _build_threshold_curve(
        holdout_df.withColumns(indicators), keys, score, list(indicators)
    )


def ranking_metrics(
    scored: DataFrame, keys: Sequence[str], score: str = "score"
) -> DataFrame:
    """Compute class counts, ROC-AUC and average precision for each group."""
    return score_curve(scored, keys, score).groupBy(*keys).agg(*ALL_ROWS.ranking())


def find_best_thresholds(
    curve: DataFrame, keys: Sequence[str], recall_floor: float = RECALL_FLOOR
) -> DataFrame:
    """Return each group's best ``threshold`` with its ``precision`` and ``recall``, omitting groups with no fraud."""
    candidates = curve.where(ALL_ROWS.frauds > 0)
    best = candidates.groupBy(*keys).agg(
        total(ALL_ROWS.frauds).alias("fraud_count"),
        ALL_ROWS.best_point(recall_floor).alias("best"),
    )
    return best.dropna(subset="best").select(
        *keys, "fraud_count", "best.threshold", "best.precision", "best.recall"
    )


def confusion_counts(
    scored: DataFrame, keys: Sequence[str], threshold: float, score: str = "score"
) -> DataFrame:
    """Compute the confusion matrix counts for each group without building a curve."""
    indicators_df = scored.withColumns({**ALL_ROWS.of_row(), "threshold": F.col(score)})
    return indicators_df.groupBy(*keys).agg(*ALL_ROWS.confusion(threshold))


def evaluate_at(
    scored: DataFrame, keys: Sequence[str], threshold: float, score: str = "score"
) -> DataFrame:
    """Compute all evaluation metrics for each group at the given threshold."""
    curve = score_curve(scored, keys, score)
    metrics_df = curve.groupBy(*keys).agg(
        *ALL_ROWS.ranking(), *ALL_ROWS.confusion(threshold)
    )
    return _with_metrics(metrics_df.withColumn("threshold", F.lit(float(threshold))))


def tune_and_evaluate(
    scored: DataFrame, keys: Sequence[str], recall_floor: float = RECALL_FLOOR
) -> DataFrame:
    """Compute all test metrics for each group at its best validation threshold.

    Groups with no validation threshold or no test rows are omitted.
    """
    best = ON_VALIDATION.best_point(recall_floor, tp=ON_TEST.tp, fp=ON_TEST.fp).alias(
        "best"
    )
    metrics_df = (
        build_holdout_curve(scored, keys).groupBy(*keys).agg(best, *ON_TEST.ranking())
    )
    tp, fp = F.col("best.tp"), F.col("best.fp")
    confusion_df = metrics_df.where(
        F.isnotnull("best") & (F.col("row_count") > 0)
    ).withColumns(
        {
            "threshold": F.col("best.threshold"),
            "tn": F.col("legitimate_count") - fp,
            "fp": fp,
            "fn": F.col("fraud_count") - tp,
            "tp": tp,
        }
    )
    return _with_metrics(confusion_df.drop("best"))


def _with_metrics(confusion_df: DataFrame) -> DataFrame:
    class_metrics = compute_class_metrics()
    return confusion_df.withColumns(
        {
            "accuracy": accuracy(),
            "precision": class_metrics["1"].precision,
            "recall": class_metrics["1"].recall,
            "f1": class_metrics["1"].f1,
            "macro_f1": class_metrics["macro avg"].f1,
            "weighted_f1": class_metrics["weighted avg"].f1,
        }
    )


def build_nested_report(metrics_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Reshape the output of `evaluate_at` or `tune_and_evaluate` to the JSON report schema."""
    class_structs = [
        F.struct(
            metrics.precision.alias("precision"),
            metrics.recall.alias("recall"),
            metrics.f1.alias("f1-score"),
            metrics.support.cast("double").alias("support"),
        ).alias(label)
        for label, metrics in compute_class_metrics().items()
    ]
    counts = [F.col(name).alias(name.upper()) for name in CONFUSION_COLUMNS]
    return metrics_df.select(
        *keys,
        *class_structs,
        "accuracy",
        "roc_auc",
        "average_precision",
        "threshold",
        *counts,
    )
