"""Tests for saving and loading file-backed tree models."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassificationModel

from remitwatch.models.boosted_trees import VALUES, TrainingSet
from remitwatch.models.registry import SavedModel
from remitwatch.models.stored_trees import StoredTrees
from remitwatch.operators.encoding import ORDERED_PRIOR, CategoryRates
from remitwatch.settings import TreeSettings


def test_fit_save_load_keeps_mllib_format_without_loading_mllib_model(
    spark, tmp_path, monkeypatch
):
    train_df = spark.range(0, 80, 1, 1).selectExpr(
        f"array(float(id % 2)) AS {VALUES}", "int(id % 2) AS is_fraud"
    )
    rates = CategoryRates.learn(
        train_df.selectExpr("'USD' AS currency", "is_fraud"),
        ["currency"],
        ORDERED_PRIOR,
    )
    saved_model = SavedModel(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(
            GBTClassificationModel,
            "read",
            lambda: pytest.fail("An MLlib model was built"),
        )
        saved_model.save(
            TrainingSet(train_df, 80, rates, ("amount",)).fit(TreeSettings(3))
        )
        loaded_model = saved_model.load()
    assert GBTClassificationModel.load(f"{loaded_model.folder}/trees").treeWeights == [
        1.0,
        0.05,
        0.05,
    ]


def test_loading_missing_trees_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        StoredTrees(spark, str(tmp_path)).loaded()
