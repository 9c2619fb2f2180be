"""Tests that every job expressible in SQL matches its DuckDB reference query."""

import importlib
import importlib.util

import pytest

from remitwatch.catalog import JOBS
from remitwatch.sources.schemas import LOGS, PAYMENTS, TRANSFERS
from tests.comparison import assert_matches_sql, get_executed_plan
from tests.made_up import make_edge_case_tables, write_table


def _find_reference_query(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job_name.upper(), None
    )


REFERENCE_QUERIES = {name: sql for name in JOBS if (sql := _find_reference_query(name))}


def _assert_job_matches_sql(spark, data_dir: str, job_name: str) -> None:
    result_df = JOBS[job_name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, REFERENCE_QUERIES[job_name])
    plan = get_executed_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_service_tables(spark, small_dir, name):
    _assert_job_matches_sql(spark, small_dir, name)


@pytest.mark.usefixtures("split_keys")
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_edge_cases_with_hot_keys_split(spark, odd_dir, name):
    _assert_job_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "missing_value_gate",
        "leakage_guard",
        "batch_file_history_check",
        "validate_scoring_inputs",
        "account_profile_store",
        "unusual_amounts",
        "merge_batches_into_history",
    ],
)
def test_matches_sql_with_empty_transfers_and_payments(spark, tmp_path, name):
    rows_by_table = make_edge_case_tables() | {TRANSFERS.name: [], PAYMENTS.name: []}
    for table in (*LOGS, *(log.delivery for log in LOGS)):
        write_table(tmp_path, table, rows_by_table[table.name])
    _assert_job_matches_sql(spark, str(tmp_path), name)
