"""Tests for joining per-period profiles to their transfers."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from remitwatch.frames import create_local_df
from remitwatch.operators.snapshots import History


def test_pair_join_sorts_by_account_first_and_matches_within_period(spark, capsys):
    log_df = create_local_df(
        spark,
        [(datetime(2024, 1, day), 1, 2, 3, 9.0, "DE", 1) for day in (1, 2, 3)],
        "event_time timestamp_ntz, user_id bigint, recipient_id bigint, merchant_id bigint, amount double,"
        " country string, transaction_successful int",
    )
    period_starts = {"fit": datetime(2024, 1, 2), "test": datetime(2024, 1, 4)}
    df = log_df.limit(1).withColumn("period", F.explode(F.lit(list(period_starts))))
    features_df = (
        History(log_df, log_df)
        .before_each(period_starts)
        .snapshot()
        .attach(df)
        .select("period", "pairs_p2p_count")
    )
    features_df.explain()
    leading_join_keys = re.findall(r"SortMergeJoin \[(\w+)#", capsys.readouterr().out)
    assert "user_id" in leading_join_keys and "period" not in leading_join_keys
    assert dict(features_df.collect()) == {"fit": 1, "test": 3}
