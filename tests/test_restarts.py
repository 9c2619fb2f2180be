"""Tests that streaming and maintenance jobs reach the same final state regardless of input batching or restarts."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from remitwatch.functions.summaries import total
from remitwatch.plans import upkeep
from remitwatch.settings import TriggerSettings
from remitwatch.sources.schemas import PAYMENTS, TRANSFERS
from remitwatch.streaming import totals, totals_sql
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.made_up import make_edge_case_tables, write_table

ROWS = make_edge_case_tables()


def _write_table_parts(data_dir, tables, parts) -> None:
    """Shuffle each table's rows out of event-time order, split them into three parts and write the selected parts."""
    for table in tables:
        rows = random.Random(1).sample(ROWS[table.name], len(ROWS[table.name]))
        for part in parts:
            write_table(data_dir, table, rows[part::3], f"third-{part}")


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    _write_table_parts(tmp_path, [TRANSFERS], [0])
    _write_table_parts(tmp_path / "outside", [TRANSFERS], [1])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            totals.stream_pair_counts,
            spark,
            str(tmp_path),
            pace=TriggerSettings(every_seconds=0.2),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "transfers.parquet/new.parquet").hardlink_to(
                next(tmp_path.glob("outside/*/*.parquet"))
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), str(tmp_path), totals_sql.STREAM_PAIR_COUNTS)


def test_stream_output_is_empty_until_files_arrive(spark, tmp_path):
    (tmp_path / "transfers.parquet").mkdir()
    assert (
        totals.stream_pair_counts(
            spark, str(tmp_path), work_dir=f"{tmp_path}/work"
        ).collect()
        == []
    )
    _write_table_parts(tmp_path, [TRANSFERS], [0])
    pair_counts_df = totals.stream_pair_counts(
        spark, str(tmp_path), work_dir=f"{tmp_path}/work"
    )
    assert_matches_sql(pair_counts_df, str(tmp_path), totals_sql.STREAM_PAIR_COUNTS)


def _read_committed_rows(table_dir: Path, columns: str = "*") -> list[tuple]:
    """Use DuckDB to read the rows in the directories listed in the table's commit manifest."""
    committed_dirs = json.loads((table_dir / "_commit.json").read_text())[
        "folders"
    ].values()
    files = [f"{table_dir}/{directory}/*.parquet" for directory in committed_dirs]
    return duckdb.sql(
        f"SELECT {columns} FROM read_parquet({files}, hive_partitioning = false)"
    ).fetchall()


def test_small_commit_writes_one_file_to_affected_bucket(spark, tmp_path):
    def run_stream():
        return totals.stream_pair_counts(
            spark, str(tmp_path), work_dir=f"{tmp_path}/work"
        )

    _write_table_parts(tmp_path, [TRANSFERS], [0])
    run_stream()
    files_before = set(tmp_path.glob("work/**/*.parquet"))
    write_table(
        tmp_path, TRANSFERS, [(1, datetime(2024, 3, 10), 1, 2, 5.0, "USD", 0)], "late"
    )
    run_stream()
    assert len(files_before ^ set(tmp_path.glob("work/**/*.parquet"))) == 1
    committed_rows = _read_committed_rows(tmp_path / "work/pair_counts")
    assert_same_rows(
        committed_rows, fetch_sql_rows(str(tmp_path), totals_sql.STREAM_PAIR_COUNTS)
    )


def test_late_row_rewrites_only_its_weekly_partition(spark, tmp_path):
    _write_table_parts(tmp_path, [TRANSFERS, PAYMENTS], [0])
    table_dir = tmp_path / "work/daily_activity"
    totals.stream_daily_user_activity(spark, str(tmp_path), work_dir=f"{tmp_path}/work")
    files_before = set(table_dir.rglob("*.parquet"))
    write_table(
        tmp_path, TRANSFERS, [(1, datetime(2024, 3, 10), 1, 2, 5.0, "USD", 0)], "late"
    )
    totals.stream_daily_user_activity(spark, str(tmp_path), work_dir=f"{tmp_path}/work")
    assert {
        path.parents[1].name
        for path in files_before ^ set(table_dir.rglob("*.parquet"))
    } == {"part=2024-03-04"}
