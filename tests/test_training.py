"""End-to-end training and scoring tests. Small ensembles cover the same behavior and keep the tests fast."""

import csv
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitwatch.errors import DataError
from remitwatch.frames import create_local_df
from remitwatch.functions.clock import time_literal
from remitwatch.models.boosted_trees import TrainingSet
from remitwatch.models.logistic import LogisticModel
from remitwatch.operators.inputs import MODEL_FEATURES
from remitwatch.settings import TrainingSettings, TreeSettings
from remitwatch.sources.tables import read_table
from tests.made_up import PAYROLL_RUN_TIME, write_table

SMALL_TRAINING_SETTINGS = TrainingSettings(trees=TreeSettings(tree_count=8))
MINIMAL_TREE_SETTINGS = TreeSettings(tree_count=2)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


def _roc_auc(rows) -> float:
    positives, negatives = (
        np.array([row.fraud_score for row in rows if row.is_fraud == label])
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def _assert_predictions_match_threshold(threshold: float, rows) -> None:
    assert rows and all(0 <= row.fraud_score <= 1 for row in rows)
    assert all(row.is_fraud_pred == (row.fraud_score >= threshold) for row in rows)


def test_default_model_has_500_trees_of_depth_6():
    assert TrainingSettings().trees == TreeSettings(
        tree_count=500, depth=6, learning_rate=0.05, seed=42
    )


@pytest.mark.usefixtures("split_keys")
def test_duplicate_training_rows_are_preserved_and_balanced_across_partitions(spark):
    row_id = F.col("id")
    features = dict.fromkeys(
        MODEL_FEATURES, F.when(row_id % 4 == 0, row_id).otherwise(1)
    )
    train_df = spark.range(16_000).withColumns(
        {**features, "is_fraud": F.lit(0), "event_time": time_literal(PAYROLL_RUN_TIME)}
    )
    prepared_df = TrainingSet.prepare(train_df).rows
    partition_sizes = [
        size
        for _, size in prepared_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000 and prepared_df.distinct().count() == 4001
    assert max(partition_sizes) < 2 * 16_000 / len(partition_sizes)


def test_logistic_baseline_ignores_constant_features_and_requires_both_classes(spark):
    df = create_local_df(
        spark,
        [(0.1, float(n), n // 5) for n in range(10)],
        "flat double, rising double, is_fraud int",
    )
    model = LogisticModel.fit(df, ["flat", "rising"])
    assert model.scales[0] == 0 and model.weights[1] > 0
    with pytest.raises(DataError, match="both fraud and legitimate"):
        LogisticModel.fit(df.where("is_fraud = 0"), ["rising"])
