"""Tests for the execution settings of the logistic regression baseline."""

from pyspark.ml.classification import LogisticRegression

from remitwatch.models.logistic import LogisticModel

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_fit_limits_codegen_method_size_and_restores_session_config(spark, monkeypatch):
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    observed_limits = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, dataset):
        observed_limits.append(spark.conf.get(HUGE_METHOD_LIMIT_KEY))
        return original_fit(estimator, dataset)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    df = spark.range(0, 40, 1, 2).selectExpr("id AS amount", "int(id > 30) AS is_fraud")
    assert LogisticModel.fit(df, ["amount"]).weights[0] > 0
    assert (
        observed_limits == ["8000"]
        and spark.conf.get(HUGE_METHOD_LIMIT_KEY) == original_limit
    )
