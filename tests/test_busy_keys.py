"""Tests that splitting hot keys reduces skew without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from remitwatch.frames import create_local_df
from remitwatch.functions.summaries import max_combiner, total
from remitwatch.operators.ranges import find_key_ranges, with_edge_count
from remitwatch.operators.running import (
    POSITION,
    Events,
    attach_prior_summaries,
    running_totals,
)
from remitwatch.operators.skew import (
    PIECE,
    PIECES_PER_TASK,
    find_hot_keys,
    salted_left_join,
    get_shuffle_parallelism,
    estimate_size,
    with_row_hash,
)
from tests.comparison import assert_same_rows, collect_rows


def _make_skewed_rows(seed: int, num_rows: int = 300) -> list[tuple]:
    """Generate (id, key, position, value) rows with a hot key, a hot null key and many ties at one position."""
    rng = random.Random(seed)
    keys = ["busy", "busy", None, "a", "b", "c"]
    positions = [50] * 40 + list(range(100))
    return [
        (n, rng.choice(keys), rng.choice(positions), rng.randint(-9, 9))
        for n in range(num_rows)
    ]


def _make_df(spark, rows):
    return create_local_df(spark, rows, "id int, key string, at int, value int")


def _max_salted_group_size(df) -> int:
    return df.groupBy("key", PIECE).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("split_keys")
def test_hot_key_is_split_for_joins_and_windows(spark):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).otherwise(row_id)
    position = F.when(row_id % 2 == 0, 7000).otherwise(row_id)
    df = with_row_hash(
        spark.range(30_000).select(row_id, key.alias("key"), position.alias("at"))
    )
    (hot_keys,) = find_hot_keys((df, ["key"]))
    hot_rows_per_task = 10_000 / get_shuffle_parallelism(spark)
    assert len(hot_keys.pieces) == 1
    assert _max_salted_group_size(hot_keys.scatter(df)) < hot_rows_per_task
    (ranges,) = find_key_ranges([(df, ["key"])], "at")
    assert (
        _max_salted_group_size(ranges.assign(df, spread_ties=True)) < hot_rows_per_task
    )


@pytest.mark.usefixtures("split_keys")
def test_broadcast_size_is_bounded_by_parallelism_with_many_large_keys(spark):
    (hot_keys,) = find_hot_keys(
        (spark.range(50_000).select((F.col("id") % 500).alias("key")), ["key"])
    )
    assert len(hot_keys.pieces) <= get_shuffle_parallelism(spark)
    assert sum(hot_keys.pieces.values()) <= (
        PIECES_PER_TASK + 1
    ) * get_shuffle_parallelism(spark)


def test_default_settings_estimate_hot_key_size_and_salt_by_amount(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "double(id) AS amount"
    )
    (hot_keys,) = find_hot_keys((df, ["key"]))
    assert list(hot_keys.sizes.values()) == [pytest.approx(200_000, rel=0.15)]
    assert _max_salted_group_size(hot_keys.scatter(with_row_hash(df))) < 10_000


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert estimate_size(spark.range(100_000)).fits_broadcast
    assert not estimate_size(
        spark.range(100).selectExpr("repeat(string(id), 1000000) AS key")
    ).fits_broadcast


@pytest.mark.usefixtures("either_layout")
def test_salted_join_has_left_join_semantics(spark):
    rows = _make_skewed_rows(1)
    names = {"busy": "B", "a": "A", "unused": "U"}
    joined_df = salted_left_join(
        _make_df(spark, rows),
        (create_local_df(spark, names.items(), "key string, name string"), ["key"]),
    )
    assert_same_rows(
        collect_rows(joined_df.select("id", "name")),
        [(n, names.get(key)) for n, key, _, _ in rows],
    )


@pytest.mark.usefixtures("either_layout")
@pytest.mark.parametrize("event_count", [0, 6, 300])
def test_prior_summaries_aggregate_only_earlier_events_per_key(spark, event_count):
    rows = _make_skewed_rows(2)
    events = _make_skewed_rows(3, event_count)
    events_df = (
        _make_df(spark, events)
        .select("key", "at", "value", "value")
        .toDF("key", POSITION, "sum", "most")
    )
    history = Events(events_df, ["key"], {"sum": total, "most": max_combiner})
    result_df = attach_prior_summaries(_make_df(spark, rows), F.col("at"), history)

    expected = []
    for row_id, key, pos, _ in rows:
        prior_values = [
            value
            for _, event_key, event_pos, value in events
            if event_key == key and event_pos < pos
        ]
        expected.append((row_id, sum(prior_values), max(prior_values, default=None)))
    assert_same_rows(collect_rows(result_df.select("id", "sum", "most")), expected)


@pytest.mark.usefixtures("either_layout")
def test_running_totals_match_python_sums(spark):
    rows = _make_skewed_rows(4)
    result_df = running_totals(_make_df(spark, rows), ["key"], F.col("at"), ["value"])

    def sum_range(key, low, high):
        return sum(
            value
            for _, row_key, pos, value in rows
            if row_key == key and low <= pos <= high
        )

    key_positions = {(key, pos) for _, key, pos, _ in rows}
    expected = [
        (
            key,
            pos,
            sum_range(key, pos, pos),
            sum_range(key, 0, pos),
            sum_range(key, 0, 99),
        )
        for key, pos in key_positions
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("inclusive", [False, True])
def test_edge_count_matches_linear_scan(spark, inclusive):
    edges = [1, 3, 3, 3, 4, 8, 8, 9]
    result_df = with_edge_count(
        spark.range(11), "count", F.lit(edges), F.col("id"), len(edges), inclusive
    )
    assert collect_rows(result_df) == [
        (value, sum(edge < value + inclusive for edge in edges)) for value in range(11)
    ]
