import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remitwatch.frames import create_local_df
from remitwatch.functions.summaries import (
    amount_statistics,
    moments_combiner,
    aggregate_moments,
)


def _merge_partial_summaries(spark, parts: list[list[float]]):
    df = create_local_df(
        spark,
        [(n, amount) for n, part in enumerate(parts) for amount in part],
        "part int, x double",
    )
    partials_df = df.groupBy("part").agg(aggregate_moments(F.col("x")).alias("x"))
    merged_df = partials_df.agg(moments_combiner(F.col("x")).alias("x"))
    return merged_df.withColumns(amount_statistics(F.col("x"), "x")).first()


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.floats(-1e7, 1e7), min_size=1, max_size=6), min_size=2, max_size=6
    )
)
def test_merged_partial_summaries_match_overall_statistics(spark, parts):
    amounts = [amount for part in parts for amount in part]
    merged = _merge_partial_summaries(spark, parts)
    assert merged.x_count == len(amounts)
    assert merged.x_mean == pytest.approx(statistics.fmean(amounts), abs=1e-6)
    assert merged.x_std == pytest.approx(statistics.stdev(amounts), rel=1e-9, abs=1e-9)


def test_stddev_is_numerically_stable_for_large_similar_amounts(spark):
    parts = [[9e8 + 0.01] * 7, [9e8 + 0.02] * 2, [9e8 + 0.04] * 40]
    assert _merge_partial_summaries(spark, parts).x_std == pytest.approx(
        statistics.stdev(sum(parts, [])), rel=1e-4
    )


def test_constant_amounts_have_exact_mean_and_zero_stddev(spark):
    merged = _merge_partial_summaries(
        spark, [[1234567.1] * size for size in (3, 7, 49, 1)]
    )
    assert (merged.x_mean, merged.x_std) == (1234567.1, 0.0)


def test_empty_input_returns_zeros(spark):
    merged = _merge_partial_summaries(spark, [])
    assert (merged.x_count, merged.x_mean, merged.x_sum, merged.x_std) == (
        0,
        0.0,
        0.0,
        0.0,
    )
