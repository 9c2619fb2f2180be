"""Score thresholding, and classification metrics from the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitwatch.functions.arithmetic import ratio

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")


def is_probability(score: Column) -> Column:
    """Check whether ``score`` is in [0, 1]. Returns false for NaN."""
    return score.between(0.0, 1.0)


def is_alert(score: Column, threshold: Column | float) -> Column:
    """Check whether ``score`` triggers an alert. The threshold is inclusive."""
    return score >= threshold


class ClassMetrics(NamedTuple):
    precision: Column
    recall: Column
    f1: Column
    support: Column


def _metrics_for_class(tp: Column, fp: Column, fn: Column) -> ClassMetrics:
    return ClassMetrics(
        precision=ratio(tp, tp + fp),
        recall=ratio(tp, tp + fn),
        f1=ratio(2 * tp, 2 * tp + fp + fn),
        support=tp + fn,
    )


def compute_class_metrics() -> dict[str, ClassMetrics]:
    """Compute per-class metrics and their macro and support-weighted averages. Undefined metrics are 0."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COLUMNS)
    legitimate = _metrics_for_class(tn, fn, fp)
    fraud = _metrics_for_class(tp, fp, fn)
    total = legitimate.support + fraud.support
    metric_pairs = list(zip(legitimate[:3], fraud[:3]))
    return {
        "0": legitimate,
        "1": fraud,
        "macro avg": ClassMetrics(
            *((neg + pos) / 2 for neg, pos in metric_pairs), total
        ),
        "weighted avg": ClassMetrics(
            *(
                ratio(neg * legitimate.support + pos * fraud.support, total)
                for neg, pos in metric_pairs
            ),
            total
        ),
    }


def accuracy() -> Column:
    tn, fp, fn, tp = map(F.col, CONFUSION_COLUMNS)
    return ratio(tn + tp, tn + fp + fn + tp)
