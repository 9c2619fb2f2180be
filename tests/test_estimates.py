"""Tests that sketches stay within their error bounds on tables large enough to make them approximate."""

import random
from bisect import bisect_left, bisect_right

import pytest

from remitwatch.operators import score_bins
from remitwatch.plans import estimates, evaluation_sql, profiling_sql
from remitwatch.plans.shared_sql import CLEAN_LOGS
from remitwatch.sources.schemas import PAST_SCORES, TRANSFERS
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.made_up import write_table


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write scores clustered near 0, in a narrow range, or with a non-fraud spike just below the minimum-recall threshold."""
    rng, rows = random.Random(3), []
    for transfer_id in range(30_000):
        is_fraud = int(transfer_id % 3 == 0)
        base_score = rng.random() ** (1 if is_fraud else 6)
        cliff_score = (
            transfer_id / 30_000 if is_fraud else 0.3 - (1 + rng.random()) * 1e-9
        )
        for model, score in {
            "near zero": base_score**20 * 1e-9,
            "sliver": 0.5 + base_score * 1e-9,
            "cliff": cliff_score,
        }.items():
            rows.append(
                (transfer_id, model, "validation", None, None, None, is_fraud, score)
            )
    return write_table(tmp_path_factory.mktemp("crowded"), PAST_SCORES, rows)


@pytest.fixture(params=["odd_dir", "large_dir", "crowded_dir"])
def scores_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_near_quantile(
    value, sorted_values: list, quantile: float, rank_error: float
) -> None:
    assert value in sorted_values
    assert (
        bisect_left(sorted_values, value)
        <= (quantile + rank_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, value)
        >= (quantile - rank_error) * len(sorted_values) - 1
    )


def test_time_cut_points(spark, data_dir):
    times = sorted(
        time
        for (time,) in fetch_sql_rows(
            data_dir, f"WITH {CLEAN_LOGS} SELECT event_time FROM clean_transfers"
        )
    )
    cuts = estimates.approx_time_cut_points(spark, data_dir).collect()
    assert [(cut.cut_name, cut.target_share) for cut in cuts] == [
        ("validation_start", 0.8),
        ("test_start", 0.9),
    ]
    for cut in cuts:
        _assert_near_quantile(cut.cut_time, times, cut.target_share, 0.001)
        assert (cut.transfer_rows, cut.rows_before) == (
            len(times),
            bisect_left(times, cut.cut_time),
        )


def test_amount_quantiles(spark, data_dir):
    sql = f"WITH {CLEAN_LOGS} SELECT (currency, is_fraud), list(amount ORDER BY amount) FROM clean_transfers GROUP BY 1"
    groups = dict(fetch_sql_rows(data_dir, sql))
    rows = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.transfer_count for row in rows} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for row in rows:
        for percentile in (50, 90, 99):
            _assert_near_quantile(
                row[f"p{percentile}"], groups[row[:2]], percentile / 100, 0.002
            )


def test_distinct_counterparties(spark, data_dir):
    estimates_by_key = {
        row[:2]: row
        for row in estimates.approx_distinct_counterparties(spark, data_dir).collect()
    }
    for metric, count_col in {
        "sender_unique_recipients": "sender_p2p_count",
        "recipient_unique_senders": "recipient_p2p_count",
        "sender_unique_merchant": "sender_trans_count",
        "trans_unique_countries": "sender_trans_count",
    }.items():
        sql = f"SELECT account_id, {count_col}, {metric} FROM ({profiling_sql.ACCOUNT_PROFILE_STORE}) WHERE {count_col} > 0"
        for account, row_count, distinct_count in fetch_sql_rows(data_dir, sql):
            row = estimates_by_key.pop((account, metric))
            assert row.row_count == row_count
            assert row.estimate >= 1 and abs(row.estimate - distinct_count) <= max(
                2, 0.05 * distinct_count
            )
    assert not estimates_by_key


def test_heavy_recipients(spark, data_dir):
    counts = {
        row[0]: row[1]
        for row in fetch_sql_rows(data_dir, profiling_sql.RECIPIENT_PROFILES)
    }
    total_count = sum(counts.values())
    heavy_hitters = [
        (account, count, total_count)
        for account, count in counts.items()
        if 2000 * count >= total_count
    ]
    assert sorted(
        estimates.approx_heavy_recipients(spark, data_dir).collect()
    ) == sorted(heavy_hitters)


def test_ranking_metrics(spark, scores_dir):
    exact_roc_auc = {
        row[:2]: row[-1] for row in fetch_sql_rows(scores_dir, evaluation_sql.ROC_AUC)
    }
    exact_avg_precision = {
        row[:4]: row[-1]
        for row in fetch_sql_rows(scores_dir, evaluation_sql.AVERAGE_PRECISION)
    }
    rows = estimates.approx_ranking_metrics(spark, scores_dir).collect()
    assert {row[:2]: row.roc_auc for row in rows} == pytest.approx(
        exact_roc_auc, abs=0.001
    )
    assert {row[:4]: row.average_precision for row in rows} == pytest.approx(
        exact_avg_precision, abs=0.01
    )


@pytest.mark.usefixtures("split_keys")
def test_bins_are_unchanged_when_edges_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    broadcast_result = collect_rows(estimates.approx_ranking_metrics(spark, odd_dir))
    monkeypatch.setattr(score_bins, "MOST_BROADCAST_GROUPS", 0)
    assert_same_rows(
        collect_rows(estimates.approx_ranking_metrics(spark, odd_dir)), broadcast_result
    )


def test_best_threshold(spark, scores_dir):
    best_precision = {
        model: precision
        for model, _, precision, _ in fetch_sql_rows(
            scores_dir, evaluation_sql.BEST_THRESHOLD
        )
    }
    curve = sorted(fetch_sql_rows(scores_dir, evaluation_sql.PRECISION_RECALL_CURVE))
    rows = estimates.approx_best_threshold(spark, scores_dir).collect()
    assert {row.model_name: row.precision for row in rows} == pytest.approx(
        best_precision, abs=0.005
    )
    for row in rows:
        operating_point = curve[
            bisect_left(curve, (row.model_name, "validation", row.threshold))
        ]
        assert (row.precision, row.recall) == operating_point[-2:]
        assert row.recall >= 0.7


@pytest.mark.parametrize(
    "job", [estimates.approx_time_cut_points, estimates.approx_heavy_recipients]
)
def test_empty_log_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_table(tmp_path, TRANSFERS, [])).collect() == []
