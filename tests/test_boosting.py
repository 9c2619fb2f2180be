"""Tests that histogram-based boosting produces the same trees as MLlib in fewer passes."""

import uuid

import pytest
from pyspark.sql import functions as F
from remitwatch.models.boosted_trees import VALUES, TrainingSet
from remitwatch.settings import TreeSettings


def _rows(spark, num_rows: int):
    x1, x2, x3, noise = (
        F.pmod(F.xxhash64("id", F.lit(n)), F.lit(10_007)) / 10_007 for n in range(4)
    )
    features = F.array(x1, F.floor(5 * x2), x3).cast("array<float>").alias("values")
    return spark.range(0, num_rows, 1, 3).select(
        features, (2 * x1 + x2 + noise > 2.6).cast("int").alias("label")
    )


def test_recurring_splits_need_no_extra_passes(spark):
    bits = [F.getbit("id", F.lit(n)) for n in range(6)]
    df = spark.range(6400).select(
        F.array(*bits).cast("array<float>").alias(VALUES),
        F.least(*bits).alias("is_fraud"),
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "recurring splits")
    try:
        model = TrainingSet(df, 6400, None, tuple("abcdef")).fit(
            TreeSettings(tree_count=20)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [tree.depth for tree in model.trees.trees] == [6] * 20
    assert len(sc.statusTracker().getJobIdsForGroup("recurring splits")) < 3 * 20


def _run_and_count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
