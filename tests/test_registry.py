"""Tests for loading saved models."""

from dataclasses import replace

from remitwatch.models.boosted_trees import VALUES, TrainingSet
from remitwatch.models.registry import SavedModel
from remitwatch.operators.encoding import ORDERED_PRIOR, CategoryRates
from remitwatch.settings import TreeSettings


def test_loaded_trees_are_cached_per_model_version(spark, tmp_path):
    train_df = spark.range(0, 80, 1, 1).selectExpr(
        f"array(float(id % 2)) AS {VALUES}", "int(id % 2) AS is_fraud"
    )
    rates = CategoryRates.learn(
        train_df.selectExpr("'USD' AS currency", "is_fraud"),
        ["currency"],
        ORDERED_PRIOR,
    )
    training_set = TrainingSet(train_df, 80, rates, ("amount",))
    saved_model = SavedModel(spark, str(tmp_path))
    for tree_count in (1, 2):
        fitted_model = training_set.fit(TreeSettings(tree_count))
        saved_model.save(fitted_model)
        trees = saved_model.load().trees
        assert trees is not fitted_model.trees and trees.getNumTrees == tree_count
        assert replace(saved_model).load().trees is trees
