"""Tests that compare the network jobs with in-memory graph algorithms."""

import random
from collections import Counter
from datetime import datetime

import pytest

from remitwatch.operators.network import find_rings, hops_from_fraud, propagate_risk
from remitwatch.plans import networks
from remitwatch.sources.schemas import TRANSFERS
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import NAN, make_table_df, write_table


def _make_transfers(edges: list[tuple]) -> list[tuple]:
    return [
        (n, datetime(2024, 1, 1), *edge[:2], 1.0, "USD", edge[2])
        for n, edge in enumerate(edges)
    ]


def _links() -> list[tuple]:
    """Return edges for a hub, a long chain with a shortcut and back edge, an unreachable cycle, self-loops and duplicates."""
    rng = random.Random(11)
    hub = [(0, account, 0) for account in range(-20, 20)]
    chain = [
        (5, 100, 0),
        *((account, account + 1, 0) for account in range(100, 114)),
        (101, 104, 0),
        (113, 0, 0),
    ]
    random_edges = [
        (rng.randrange(60), rng.randrange(60), int(rng.random() < 0.05))
        for _ in range(80)
    ]
    return [
        *hub,
        *hub[:5],
        *chain,
        (200, 201, 0),
        (201, 200, 0),
        (7, 7, 1),
        (300, 0, 1),
        *random_edges,
    ]


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory) -> str:
    invalid_rows = [
        (-1, None, 0, 200, 1.0, "USD", 1),
        (-2, datetime(2024, 1, 1), 0, 999, NAN, "USD", 1),
    ]
    return write_table(
        tmp_path_factory.mktemp("network"),
        TRANSFERS,
        _make_transfers(_links()) + invalid_rows,
    )


def _compute_bfs_hops(edges: list[tuple]) -> list[tuple]:
    frontier, hops, visited = (
        {target: target for _, target, is_fraud in edges if is_fraud},
        0,
        {},
    )
    while frontier:
        visited |= {account: (hops, source) for account, source in frontier.items()}
        candidates = [
            (frontier[account], target)
            for account, target, _ in edges
            if account in frontier
        ]
        frontier = {
            target: source
            for source, target in sorted(candidates, reverse=True)
            if target not in visited
        }
        hops += 1
    accounts = {account for edge in edges for account in edge[:2]}
    return [(account, *visited.get(account, (None, None))) for account in accounts]


@pytest.mark.usefixtures("either_layout")
def test_hops_match_breadth_first_search(spark, network_dir):
    assert_same_rows(
        collect_rows(networks.hops_from_known_fraud(spark, network_dir)),
        _compute_bfs_hops(_links()),
    )


@pytest.mark.usefixtures("split_keys")
def test_risk_propagation_matches_personalized_pagerank(spark, network_dir):
    edges = _links()
    out_degree = Counter(account for account, _, _ in edges)
    fraud_counts = Counter(target for _, target, is_fraud in edges if is_fraud)
    risk = initial_risk = {
        account: fraud_counts[account] / fraud_counts.total()
        for edge in edges
        for account in edge[:2]
    }
    for _ in range(20):
        dangling_risk = sum(
            value for account, value in risk.items() if not out_degree[account]
        )
        incoming_risk = {
            account: dangling_risk * weight for account, weight in initial_risk.items()
        }
        for account, target, _ in edges:
            incoming_risk[target] += risk[account] / out_degree[account]
        risk = {
            account: 0.85 * incoming_risk[account] + 0.15 * initial_risk[account]
            for account in initial_risk
        }
    assert dict(
        networks.fraud_risk_propagation(spark, network_dir).collect()
    ) == pytest.approx(risk, rel=1e-9)


def test_long_chain_forms_one_connected_component(spark):
    chain_df = make_table_df(
        spark,
        TRANSFERS,
        _make_transfers(
            [(account, account + 1, 1) for account in range(500)] + [(-1, -1, 1)]
        ),
    )
    assert_same_rows(
        collect_rows(find_rings(chain_df)),
        [(-1, -1, 1, 1), *((account, 0, 501, 500) for account in range(501))],
    )


def test_graph_without_fraud_has_no_rings_hops_or_risk(spark):
    transfers_df = make_table_df(spark, TRANSFERS, _make_transfers([(1, 2, 0)]))
    assert find_rings(transfers_df.where("is_fraud = 1")).collect() == []
    assert sorted(hops_from_fraud(transfers_df).collect()) == [
        (1, None, None),
        (2, None, None),
    ]
    assert sorted(propagate_risk(transfers_df).collect()) == [(1, 0.0), (2, 0.0)]
