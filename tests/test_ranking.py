import json
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitwatch.frames import create_local_df
from remitwatch.operators import bootstrap
from remitwatch.operators.ranking import (
    find_best_thresholds,
    evaluate_at,
    build_nested_report,
    ranking_metrics,
    score_curve,
)
from remitwatch.plans import evaluation
from remitwatch.sources.tables import read_labelled_scores
from tests.comparison import assert_same_rows, collect_rows


def _make_scores_df(spark, scores, labels):
    return create_local_df(
        spark,
        [("m", *row) for row in zip(scores, labels)],
        "model string, score double, is_fraud int",
    )


@pytest.mark.parametrize(
    ("tenths", "labels", "best", "ranking"),
    [
        (
            [9, 8, 8, 7, 6, 5, 4, 3, 2, 1],
            [1, 1, 0, 1, 0, 0, 1, 0, 0, 0],
            (0.7, 0.75, 0.75),
            (0.8125, 0.747024),
        ),
        (
            [8, 7, 6, 5, 4, 3, 2, 1],
            [0, 0, 0, 1, 1, 1, 0, 1],
            (0.1, 0.5, 1.0),
            (0.1875, 0.4125),
        ),
        ([5, 5, 5, 5], [1, 0, 0, 0], (0.5, 0.25, 1.0), (0.5, 0.25)),
        ([9] * 7 + [1] * 4, [1] * 10 + [0], (0.9, 1.0, 0.7), (0.85, 0.972727)),
    ],
    ids=[
        "ranking",
        "tied precision takes the lowest threshold",
        "equal scores",
        "recall exactly on the floor",
    ],
)
def test_threshold_and_metrics_match_hand_computed_values(
    spark, tenths, labels, best, ranking
):
    scores_df = _make_scores_df(spark, [tenth / 10 for tenth in tenths], labels)
    best_point = find_best_thresholds(
        score_curve(scores_df, ["model"]), ["model"]
    ).first()
    metrics = ranking_metrics(scores_df, ["model"]).first()
    assert (best_point.threshold, best_point.precision, best_point.recall) == best
    assert (metrics.roc_auc, metrics.average_precision) == pytest.approx(
        ranking, abs=1e-6
    )


@pytest.mark.usefixtures("split_keys")
def test_roc_auc_equals_fraction_of_concordant_pairs(spark):
    rng = random.Random(5)
    labels = [int(rng.random() < 0.3) for _ in range(300)]
    scores = [rng.randrange(40 + 20 * label) / 60 for label in labels]
    positives, negatives = (
        [score for score, label in zip(scores, labels) if label == target]
        for target in (1, 0)
    )
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    metrics = ranking_metrics(_make_scores_df(spark, scores, labels), ["model"]).first()
    assert metrics.roc_auc == pytest.approx(sum(concordance) / len(concordance))


def test_single_class_has_confusion_matrix_but_no_threshold_or_roc_auc(spark):
    scores_df = _make_scores_df(spark, [0.9, 0.1], [0, 0])
    row = evaluate_at(scores_df, ["model"], 0.5).first()
    assert (
        row.tn,
        row.fp,
        row.fn,
        row.tp,
        row.recall,
        row.roc_auc,
        row.average_precision,
    ) == (1, 1, 0, 0, 0, None, 0)
    assert (
        find_best_thresholds(score_curve(scores_df, ["model"]), ["model"]).collect()
        == []
    )


def test_classification_report_on_highly_imbalanced_holdout(spark):
    row_id = F.col("id")
    fraud = row_id < 179
    alerted = (row_id < 128) | row_id.between(179, 217)
    scores_df = spark.range(246_703).select(
        fraud.cast("int").alias("is_fraud"), alerted.cast("double").alias("score")
    )
    report = build_nested_report(evaluate_at(scores_df, [], 0.66)).first().asDict()
    assert [report[name] for name in ("TN", "FP", "FN", "TP")] == [246_485, 39, 51, 128]
    assert report["accuracy"] == pytest.approx(0.999635, abs=1e-6)
    assert tuple(report["0"]) == pytest.approx(
        (0.999793, 0.999842, 0.999817, 246_524), abs=1e-6
    )
    assert tuple(report["1"]) == pytest.approx(
        (0.766467, 0.715084, 0.739884, 179), abs=1e-6
    )
    assert tuple(report["macro avg"]) == pytest.approx(
        (0.883130, 0.857463, 0.869851, 246_703), abs=1e-6
    )
    assert tuple(report["weighted avg"]) == pytest.approx(
        (0.999624, 0.999635, 0.999629, 246_703), abs=1e-6
    )


def test_writes_one_json_report_per_model(spark, odd_dir, tmp_path):
    metrics_df = evaluation.evaluation_report(spark, odd_dir, work_dir=str(tmp_path))
    rows_by_model = {row.model_name: row for row in metrics_df.collect()}
    lines = [
        line
        for part in tmp_path.glob("model_reports/*.json")
        for line in part.read_text("utf-8").splitlines()
    ]
    assert len(lines) == len(rows_by_model) > 0
    for report in map(json.loads, lines):
        row = rows_by_model[report["model_name"]]
        assert (report["1"]["f1-score"], report["weighted avg"]["f1-score"]) == (
            row.f1,
            row.weighted_f1,
        )
        assert (report["TP"], report["threshold"], report["roc_auc"]) == (
            row.tp,
            row.threshold,
            row.roc_auc,
        )


def _reference_isotonic_regression(
    labels_by_score: dict[float, list[int]],
) -> dict[float, float]:
    """Compute the isotonic fit at each score using the closed-form max-min formula over interval means."""
    scores = sorted(labels_by_score)
    cum_frauds, cum_counts = [0], [0]
    for score in scores:
        cum_frauds.append(cum_frauds[-1] + sum(labels_by_score[score]))
        cum_counts.append(cum_counts[-1] + len(labels_by_score[score]))

    def interval_mean(start: int, end: int) -> float:
        return (cum_frauds[end + 1] - cum_frauds[start]) / (
            cum_counts[end + 1] - cum_counts[start]
        )

    return {
        score: max(
            min(interval_mean(start, end) for end in range(i, len(scores)))
            for start in range(i + 1)
        )
        for i, score in enumerate(scores)
    }


@pytest.mark.usefixtures("either_layout")
def test_calibration_matches_isotonic_regression(spark, odd_dir):
    rows = read_labelled_scores(spark, odd_dir).collect()
    validation_labels = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if row.holdout == "validation":
            validation_labels[row.model_name][row.score].append(row.is_fraud)
    fits = {
        model: _reference_isotonic_regression(labels)
        for model, labels in validation_labels.items()
    }
    expected = {
        (
            row.model_name,
            row.score,
            fit[
                max(
                    (boundary for boundary in fit if boundary <= row.score),
                    default=min(fit),
                )
            ],
        )
        for row in rows
        if (fit := fits.get(row.model_name))
    }
    assert_same_rows(
        collect_rows(evaluation.score_calibration(spark, odd_dir)), expected
    )


def _reference_metrics(
    scores: np.ndarray, labels: np.ndarray, threshold: float
) -> list[float]:
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    true_positives = (positives >= threshold).sum()
    alert_count = (scores >= threshold).sum()
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    precisions = (positives >= positives[:, None]).sum(axis=1) / (
        scores >= positives[:, None]
    ).sum(axis=1)
    f1 = 2 * true_positives / (alert_count + len(positives))
    return [
        true_positives / max(alert_count, 1),
        true_positives / len(positives),
        f1,
        roc_auc,
        precisions.mean(),
    ]


@pytest.mark.parametrize("frauds_per_chunk", [4, 1000])
def test_count_bootstrap_matches_row_bootstrap_distribution(
    spark, monkeypatch, frauds_per_chunk
):
    monkeypatch.setattr(bootstrap, "FRAUDS_PER_CHUNK", frauds_per_chunk)
    rng = np.random.default_rng(1)
    labels = (rng.random(150) < 0.2).astype(int)
    scores = np.round((rng.random(150) + 0.5 * labels) / 1.5, 2)
    expected = [
        _reference_metrics(scores[idx], labels[idx], 0.555)
        for idx in rng.integers(150, size=(4000, 150))
    ]
    thresholds_df = create_local_df(
        spark, [("m", 0.555)], "model string, threshold double"
    )
    metrics_df = bootstrap.compute_bootstrap_metrics(
        _make_scores_df(spark, scores, labels), thresholds_df, ["model"], resamples=3950
    )
    actual = collect_rows(metrics_df.select(*bootstrap.METRICS))
    assert len(actual) == 3950
    assert np.mean(actual, axis=0) == pytest.approx(
        np.mean(expected, axis=0), abs=0.006
    )
    assert np.std(actual, axis=0) == pytest.approx(np.std(expected, axis=0), rel=0.06)


def test_confidence_intervals_contain_reported_metrics(spark, medium_dir):
    report = {
        row.model_name: row
        for row in evaluation.evaluation_report(spark, medium_dir).collect()
    }
    intervals = evaluation.metric_confidence_intervals(spark, medium_dir).collect()
    assert (
        len(intervals)
        == 5 * sum(row.roc_auc is not None for row in report.values())
        > 0
    )
    for (
        model_name,
        metric,
        test_rows,
        test_frauds,
        estimate,
        lower_bound,
        upper_bound,
    ) in intervals:
        row = report[model_name]
        assert (test_rows, test_frauds) == (
            row.tn + row.fp + row.fn + row.tp,
            row.fn + row.tp,
        )
        assert (
            0 <= lower_bound <= estimate <= upper_bound <= 1
            and estimate == pytest.approx(row[metric])
        )
