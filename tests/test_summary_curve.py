"""Tests for building a score curve from materialized per-score counts."""

import pytest

from remitwatch.operators.ranking import score_curve, summary_curve


def _make_scores_df(spark):
    return spark.range(900).selectExpr(
        "id % 2 AS model", "id % 101 / 100 AS score", "int(id % 7 = 0) AS is_fraud"
    )


def test_materialized_counts_are_not_reaggregated(spark, capsys):
    summary_curve(_make_scores_df(spark), ["model"]).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.usefixtures("either_layout")
def test_summary_curve_matches_score_curve(spark):
    actual, expected = (
        sorted(curve_fn(_make_scores_df(spark), ["model"]).collect())
        for curve_fn in (summary_curve, score_curve)
    )
    assert actual == expected
