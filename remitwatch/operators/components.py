"""Connected components of a graph given as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.operators.skew import salted_left_join, num_tasks_for_scan
from remitwatch.storage import Scratch

LINKS_PER_TASK = 25_000


def connected_components(
    edges: DataFrame, edge_count: int, scratch: Scratch
) -> DataFrame:
    """Return ``(node, leader)`` for every node, where ``leader`` is the member that identifies its component.

    ``edges`` must be a materialized two-column DataFrame. Each iteration contracts the graph by merging every
    node into its lowest-hash neighbour, so even long chains converge in logarithmically many iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The result reads from
    tables in ``scratch``.
    """
    remaining = edges.toDF("node", "target")
    size = edge_count
    iterations = []
    while size or not iterations:
        leaders = _choose_leaders(remaining, seed=len(iterations))
        iterations.append((leaders, 2 * size))
        lookups = (leaders, ["node"]), (leaders.toDF("target", "other"), ["target"])
        cross_edges = salted_left_join(remaining, *lookups, row_count=size).where(
            F.col("leader") != F.col("other")
        )
        contracted = cross_edges.select(
            F.least("leader", "other"), F.greatest("leader", "other")
        ).distinct()
        num_tasks = num_tasks_for_scan(edges.sparkSession, size, LINKS_PER_TASK)
        remaining, size = scratch.counted(
            contracted.toDF("node", "target").coalesce(num_tasks)
        )

    components, _ = iterations.pop()
    for leaders, max_nodes in reversed(iterations):
        joined = salted_left_join(
            leaders,
            (components.toDF("leader", "last_leader"), ["leader"]),
            row_count=max_nodes,
        )
        components = joined.select(
            "node", F.coalesce("last_leader", "leader").alias("leader")
        )
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours.

    The first iteration compares node IDs instead, so a star centred on its smallest node contracts in one pass.
    """

    def sort_key(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed)) if seed else F.col(column)

    min_node = F.when(sort_key("node") < sort_key("target"), F.col("node")).otherwise(
        F.col("target")
    )
    candidates = edges.select(
        F.explode(F.array("node", "target")).alias("node"), min_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", sort_key("leader")).alias("leader")
    )
