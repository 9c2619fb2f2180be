"""Tests for target encoding of training rows using only earlier training rows."""

from datetime import datetime, timedelta

import pytest

from remitwatch.frames import create_local_df
from remitwatch.operators.encoding import encode_in_time_order
from remitwatch.operators.ranges import RANGE_ID, find_key_ranges
from remitwatch.operators.skew import PIECE, with_row_hash


@pytest.mark.usefixtures("either_layout")
def test_encoding_training_rows_avoids_union_and_uses_only_earlier_rows(spark, capsys):
    def to_timestamp(offset_us: int) -> datetime | None:
        return (
            datetime(2024, 3, 10, 2) + timedelta(microseconds=offset_us)
            if offset_us
            else None
        )

    rows = [
        (
            30 if n % 3 else n % 61,
            n % 9 or None,
            "USD" if n % 5 else None,
            int(n % 7 == 0),
        )
        for n in range(400)
    ]
    schema = "id int, event_time timestamp_ntz, user_id bigint, currency string, is_fraud int"
    df = create_local_df(
        spark,
        [
            (n, to_timestamp(offset_us), *rest)
            for n, (offset_us, *rest) in enumerate(rows)
        ],
        schema,
    )

    def compute_fraud_rate(row: tuple, key_index: int) -> float:
        labels = [
            other[3]
            for other in rows
            if other[key_index] == row[key_index] and other[0] < row[0]
        ]
        return (sum(labels) + 0.05) / (len(labels) + 1)

    encoded_df = encode_in_time_order(df, df, ["user_id", "currency"])
    encoded_df.explain()
    assert "Union" not in capsys.readouterr().out
    actual = sorted(
        map(
            tuple,
            encoded_df.select("id", "user_id_encoded", "currency_encoded").collect(),
        )
    )
    assert actual == [
        (n, compute_fraud_rate(row, 1), compute_fraud_rate(row, 2))
        for n, row in enumerate(rows)
    ]


@pytest.mark.usefixtures("split_keys")
def test_tied_positions_share_one_range_across_multiple_salt_buckets(spark):
    df = with_row_hash(
        spark.range(6000).selectExpr(
            "id", "0 AS key", "if(id % 2 = 0, 3000, id) AS position"
        )
    )
    (ranges,) = find_key_ranges([(df, ["key"])], "position")
    assignments = ranges.assign_stretches(df).toPandas().sort_values("position")
    assert (
        assignments[RANGE_ID].is_monotonic_increasing
        and assignments.groupby("position")[RANGE_ID].nunique().max() == 1
    )
    assert (
        len(assignments) == 6000
        and assignments.groupby([RANGE_ID, PIECE]).size().max() < 600
    )
