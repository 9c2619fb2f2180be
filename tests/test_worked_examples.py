"""Tests that compare job output with hand-computed results on small synthetic tables."""

from datetime import date, datetime

import pytest

from remitwatch.plans import encodings, evaluation, feature_health, monitoring
from remitwatch.sources.schemas import PAST_SCORES, PAYMENTS, TRANSFERS
from tests.made_up import write_table


@pytest.fixture(scope="module")
def twenty_days(tmp_path_factory) -> str:
    """Write 20 transfers from account 1, where transfer ``n`` has amount ``n`` and occurs on day ``n + 1``.

    Rows 3 to 15 are the training split, 16 and 17 validation, and 18 and 19 test. Multiples of 5 go to
    account 9 and the rest to account 2. Transfers to account 9 and the last transfer are labelled as fraud.
    """
    data_dir = tmp_path_factory.mktemp("twenty")
    write_table(data_dir, PAYMENTS, [(datetime(2023, 12, 1), 1, 7, 5.0, "DE", 1)])
    fraud_ids = {0, 5, 10, 15, 19}
    rows = [
        (
            n,
            datetime(2024, 1, n + 1),
            1,
            2 if n % 5 else 9,
            n,
            "USD",
            int(n in fraud_ids),
        )
        for n in range(20)
    ]
    return write_table(data_dir, TRANSFERS, rows)


def _write_scores(data_dir, rows) -> str:
    score_rows = [
        (*keys, datetime(2024, 1, 1), 1.0, "USD", label, score)
        for *keys, label, score in rows
    ]
    return write_table(data_dir, PAST_SCORES, score_rows)


def test_ordered_encoding_uses_only_earlier_training_rows(spark, twenty_days):
    encoded = {
        row.row_id: row
        for row in encodings.ordered_target_encoding(spark, twenty_days).collect()
    }
    assert sorted(encoded) == list(range(3, 20))
    assert [encoded[n].recipient_id_encoded for n in (5, 10, 15)] == pytest.approx(
        [0.05, 1.05 / 2, 2.05 / 3]
    )
    assert (
        encoded[19][2:]
        == encoded[16][2:]
        == pytest.approx((3.05 / 14, 0.05 / 11, 3.05 / 14))
    )


def test_out_of_fold_encoding_excludes_own_fold(spark, twenty_days):
    encoded = {
        row.row_id: row
        for row in encodings.out_of_fold_target_encoding(spark, twenty_days).collect()
    }
    # Excluding the fold with rows 5, 9 and 13 leaves ten training rows; both transfers to account 9 are fraud.
    assert encoded[5][2:] == pytest.approx((0.2, (2 + 10 * 0.2) / (2 + 10), 0.2))
    assert encoded[19].recipient_id_encoded == pytest.approx(
        (0 + 10 * 3 / 13) / (10 + 10)
    )


def test_drift_is_mean_shift_divided_by_training_stddev(spark, twenty_days):
    drift = {
        row[:2]: row[2:]
        for row in feature_health.feature_drift(spark, twenty_days).collect()
    }
    stddev = (182 / 12) ** 0.5
    assert drift["amount", "fit"] == pytest.approx((13, 9, stddev, 3, 15, 0))
    assert drift["amount", "test"] == pytest.approx(
        (2, 18.5, 0.5**0.5, 18, 19, 9.5 / stddev)
    )
    assert drift["sender_p2p_count", "validation"] == pytest.approx(
        (2, 16, 0, 16, 16, (16 - 3) / 1e-6)
    )


def test_feature_separation_equals_fraction_of_concordant_pairs(spark, twenty_days):
    separation = {
        row[:2]: row[2:]
        for row in feature_health.feature_separation(spark, twenty_days).collect()
    }
    # The fraudulent amounts 5, 10 and 15 exceed 2, 6 and 10 of the ten legitimate amounts, respectively.
    assert separation["amount", "fit"] == pytest.approx((3, 10, 18 / 30))
    assert separation["pairs_p2p_count", "fit"] == (3, 10, 0.0)
    assert separation["hour", "test"] == (1, 1, 0.5)
    assert separation["amount", "validation"] == (0, 2, None)


def test_only_second_test_transfer_has_stale_features(spark, twenty_days):
    staleness = {
        row[:2]: row[2:]
        for row in feature_health.snapshot_staleness(spark, twenty_days).collect()
    }
    assert staleness["sender_p2p_sum", 1] == (1, 1, 18.0)
    assert staleness["sender_p2p_mean", 1] == (1, 1, 0.5)
    assert staleness["sender_trans_count", 1] == (1, 0, 0.0)
    assert {counts[1] for (_, label), counts in staleness.items() if label == 0} == {0}


def test_higher_recall_floor_lowers_precision_and_increases_alerts(spark, tmp_path):
    validation_rows = [
        (n, "m", "validation", label, 0.9 - n / 8)
        for n, label in enumerate([1, 1, 0, 1, 0, 0, 1])
    ]
    test_rows = [(10, "m", "test", 1, 0.6), (11, "m", "test", 0, 0.2)]
    sweep_df = evaluation.recall_floor_sweep(
        spark, _write_scores(tmp_path, validation_rows + test_rows)
    )
    by_floor = {row.floor_percent: row[2:] for row in sweep_df.collect()}
    assert by_floor[50] == pytest.approx((0.775, 1, 0.5, 0, 0))
    assert by_floor[55] == by_floor[75] == pytest.approx((0.525, 0.75, 0.75, 1, 1))
    assert by_floor[80] == by_floor[100] == pytest.approx((0.15, 4 / 7, 1, 2, 1))


def test_model_disagreement_deduplicates_transfers_and_requires_matching_labels(
    spark, tmp_path
):
    scores_a = [(1, 0.66), (1, 0.66), (2, 0.9), (3, 0.1), (4, 0.9), (5, 0.9)]
    scores_b = [(1, 1, 0.7), (2, 1, 0.65), (3, 1, 0.2), (4, 0, 0.9)]
    rows = [(n, "a", "test", 1, score) for n, score in scores_a] + [
        (n, "b", "test", *rest) for n, *rest in scores_b
    ]
    assert monitoring.model_disagreement(
        spark, _write_scores(tmp_path, rows)
    ).collect() == [("a", "b", 1, 1, 1, 0, 1)]


def test_review_queue_contains_top_twenty_distinct_alerts(spark, tmp_path):
    scores = [(99, 1.0), (99, 1.0), (98, 0.65), *((n, 0.66) for n in range(25))]
    data_dir = _write_scores(
        tmp_path, [(n, "m", "test", None, score) for n, score in scores]
    )
    expected = enumerate([(99, 1.0), *((n, 0.66) for n in range(19))], start=1)
    queue = sorted(monitoring.daily_review_queue(spark, data_dir).collect())
    assert queue == [
        ("m", date(2024, 1, 1), position, *alert, 26) for position, alert in expected
    ]
