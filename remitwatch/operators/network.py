"""Fraud analysis on the transfer graph: ring detection, hop distances and risk propagation.

Each iteration is checkpointed to shared storage to keep query plans short and limit recomputation after an
executor loss to one step. Checkpoints are deleted once no longer needed. The edges of hot accounts are salted
across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.frames import union_all
from remitwatch.functions.summaries import total
from remitwatch.operators.components import LINKS_PER_TASK, connected_components
from remitwatch.operators.inputs import LABEL
from remitwatch.operators.skew import (
    ROW_HASH,
    find_hot_keys,
    salted_left_join,
    num_tasks_for_scan,
    with_row_hash,
)
from remitwatch.storage import Scratch

HOPS_PER_PRUNING = 8


def _links(transfers: DataFrame) -> DataFrame:
    """Return one directed edge per (``account_id``, ``target``) pair, with its transfer and fraud counts."""
    pairs = transfers.groupBy(
        F.col("user_id").alias("account_id"), F.col("recipient_id").alias("target")
    )
    return pairs.agg(F.count("*").alias("transfers"), F.sum(LABEL).alias("frauds"))


def _accounts(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.explode(F.array("account_id", "target")).alias("account_id")
    ).distinct()


class _OutgoingLinks:
    """Materialized edges, partitioned and sorted by join key and cached so that iterations do not reshuffle them."""

    def __init__(self, edges: DataFrame, size: int) -> None:
        (self._busy,) = find_hot_keys((edges, ["account_id"]))
        join_keys = self._busy.piece_keys
        num_partitions = num_tasks_for_scan(edges.sparkSession, size, LINKS_PER_TASK)
        salted_edges = self._busy.scatter(with_row_hash(edges)).drop(ROW_HASH)
        self._links = salted_edges.repartition(
            num_partitions, *join_keys
        ).sortWithinPartitions(*join_keys)

    def __enter__(self) -> "_OutgoingLinks":
        self._links.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._links.unpersist()

    def follow(self, accounts: DataFrame) -> DataFrame:
        """Join ``accounts`` to their outgoing edges and replace ``account_id`` with each edge's target."""
        joined_df = self._links.join(
            self._busy.replicate(accounts), self._busy.piece_keys
        )
        return joined_df.withColumn("account_id", F.col("target"))


def find_rings(transfers: DataFrame) -> DataFrame:
    """Find the weakly connected components of the graph, each identified by its smallest account ID."""
    scratch = Scratch(transfers.sparkSession, "rings")
    edges, edge_count = scratch.counted(_links(transfers))
    rings = connected_components(
        edges.select("account_id", "target"), edge_count, scratch
    ).toDF("account_id", "leader")
    sent_counts = edges.groupBy("account_id").agg(F.sum("transfers").alias("transfers"))
    members = scratch.keep_only(rings.join(sent_counts, "account_id", "left"))
    totals = members.groupBy("leader").agg(
        F.min("account_id").alias("ring_id"),
        F.count("*").alias("ring_accounts"),
        F.sum("transfers").alias("ring_transfers"),
    )
    return salted_left_join(
        members, (totals, ["leader"]), row_count=2 * edge_count
    ).drop("leader", "transfers")


def hops_from_fraud(transfers: DataFrame) -> DataFrame:
    """Return each account's hop distance from the nearest fraud recipient and that source's ID (smallest on ties).

    Runs a multi-source breadth-first search. Edges into visited accounts are pruned every few hops,
    so that traversing a long chain does not repeatedly scan the whole graph.
    """
    scratch = Scratch(transfers.sparkSession, "hops")
    edges, edge_count = scratch.counted(_links(transfers))
    sources = (
        edges.where(F.col("frauds") > 0)
        .select("target", "target")
        .toDF("account_id", "nearest_source")
    )
    frontier, frontier_size = scratch.counted(
        sources.distinct().withColumn("hops", F.lit(0))
    )

    active_edges = edges.select("account_id", "target")
    visited = [frontier]
    while frontier_size:
        levels = [frontier]
        with _OutgoingLinks(active_edges, edge_count) as outgoing:
            while frontier_size and len(levels) <= HOPS_PER_PRUNING:
                neighbours = outgoing.follow(frontier).groupBy("account_id")
                candidates = neighbours.agg(
                    F.min("nearest_source"), F.lit(len(visited))
                ).toDF(*frontier.columns)
                frontier, frontier_size = scratch.counted(
                    candidates.join(union_all(levels), "account_id", "left_anti")
                )
                levels.append(frontier)
                visited.append(frontier)
        if frontier_size:
            visited_targets = union_all(levels).select(
                F.col("account_id").alias("target"), "hops"
            )
            joined_df = salted_left_join(
                active_edges, (visited_targets, ["target"]), row_count=edge_count
            )
            prev_edges = active_edges
            active_edges, edge_count = scratch.counted(
                joined_df.where(F.isnull("hops")).drop("hops")
            )
            scratch.release(prev_edges)

    accounts = _accounts(edges).join(union_all(visited), "account_id", "left")
    return scratch.keep_only(accounts.select("account_id", "hops", "nearest_source"))


def propagate_risk(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute risk scores with personalised PageRank, seeded from fraud recipients.

    Risk sums to 1, so the mass redistributed to the seeds in each iteration is exactly the mass not
    propagated along an edge, due to damping or to dangling nodes (accounts that never sent a transfer).
    """
    scratch = Scratch(transfers.sparkSession, "risk")
    edges, edge_count = scratch.counted(_links(transfers))
    fraud_recipients = edges.where(F.col("frauds") > 0).groupBy(
        F.col("target").alias("account_id")
    )
    seeds, fraud_count = _materialize_with_total_risk(
        fraud_recipients.agg(F.sum("frauds").alias("risk")), scratch
    )
    risk_dfs = [_accounts(edges).withColumn("risk", F.lit(0.0))]

    def distribute_to_seeds(mass: float) -> DataFrame:
        return seeds.withColumn("risk", F.col("risk") * (mass / fraud_count))

    if fraud_count:
        sent_counts = edges.groupBy("account_id").agg(F.sum("transfers").alias("sent"))
        weighted_edges = salted_left_join(edges, (sent_counts, ["account_id"])).select(
            "account_id",
            "target",
            (damping * F.col("transfers") / F.col("sent")).alias("weight"),
        )
        with _OutgoingLinks(weighted_edges, edge_count) as outgoing:
            current_risk, received_risk = distribute_to_seeds(1.0), None
            for _ in range(iterations):
                contributions, prev_received_risk = (
                    outgoing.follow(current_risk).groupBy("account_id"),
                    received_risk,
                )
                received_risk, propagated_mass = _materialize_with_total_risk(
                    contributions.agg(
                        F.sum(F.col("risk") * F.col("weight")).alias("risk")
                    ),
                    scratch,
                )
                scratch.release(prev_received_risk)
                current_risk = received_risk.unionByName(
                    distribute_to_seeds(1 - propagated_mass)
                )
        risk_dfs.append(current_risk)
    return scratch.keep_only(
        union_all(risk_dfs).groupBy("account_id").agg(F.sum("risk").alias("risk"))
    )


def _materialize_with_total_risk(
    df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, float]:
    materialized_df, metrics = scratch.measured(df, risk=total(F.col("risk")))
    return materialized_df, metrics["risk"]
