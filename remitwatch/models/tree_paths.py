"""Vectorised traversal of saved trees for scores, staged predictions and per-feature contributions.

MLlib only returns the final probability, row by row and with a copy of the model in every task. These functions
broadcast the saved nodes, whose count is bounded by the tree settings, and traverse them in batches of rows.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class _FlatNodes:
    """The nodes of all trees as flat arrays, with tree depths keyed by root index.

    ``children`` holds each node's right child, then its left. Both children of a leaf point to the leaf itself.
    """

    depths: dict[int, int]
    input_number: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray

    def path(self, root: int, values: np.ndarray) -> list[np.ndarray]:
        """Return each row's node index at every tree level, starting from ``root``."""
        row_offsets = np.arange(0, values.size, values.shape[1])
        levels = [np.full(len(values), root)]
        for _ in range(self.depths[root]):
            node = levels[-1]
            goes_left = values.take(
                row_offsets + self.input_number.take(node)
            ) <= self.cut.take(node)
            levels.append(self.children.take(2 * node + goes_left))
        return levels

    def log_odds_after(
        self, values: np.ndarray, tree_counts: Sequence[int]
    ) -> np.ndarray:
        cumulative, stages = np.zeros(len(values)), []
        for tree_count, root in enumerate(self.depths, start=1):
            cumulative = cumulative + self.log_odds.take(self.path(root, values)[-1])
            if tree_count in tree_counts:
                stages.append(cumulative)
        return np.column_stack(stages)

    def contributions(self, values: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(0, values.size, values.shape[1])
        contribs = np.zeros(values.size)
        for root in self.depths:
            for node, child in pairwise(self.path(root, values)):
                deltas = self.log_odds.take(child) - self.log_odds.take(node)
                np.add.at(contribs, row_offsets + self.input_number.take(node), deltas)
        return contribs.reshape(values.shape)


def _depth(children: np.ndarray, node: int) -> int:
    return (
        0
        if children[node, 0] == node
        else 1 + max(_depth(children, child) for child in children[node])
    )


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class TreePaths:
    """Column functions that evaluate the MLlib trees saved in ``folder`` on feature arrays."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        nodes_df = spark.read.parquet(f"{folder}/data").select(
            "treeID",
            "nodeData.id",
            "nodeData.prediction",
            "nodeData.leftChild",
            "nodeData.rightChild",
            F.greatest("nodeData.split.featureIndex", F.lit(0)).alias("input_number"),
            F.coalesce(
                F.get("nodeData.split.leftCategoriesOrThreshold", 0), F.lit(0.0)
            ).alias("cut"),
        )
        table = nodes_df.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
        tree_id, node_id, prediction, left, right, feature_index, threshold = (
            col.to_numpy() for col in table.columns
        )
        roots = np.flatnonzero(node_id == 0)
        left, right = (
            roots[tree_id] + np.where(child < 0, node_id, child)
            for child in (left, right)
        )
        weights = [
            weight
            for *_, weight in sorted(
                spark.read.parquet(f"{folder}/treesMetadata").collect()
            )
        ]
        # MLlib's weighted tree predictions sum to half the log odds.
        log_odds = 2 * np.array(weights)[tree_id] * prediction
        self.tree_count = len(roots)
        self.base_log_odds = float(log_odds[roots].sum())
        children = np.column_stack([right, left])
        depths = {int(root): _depth(children, root) for root in roots}
        self._nodes = spark.sparkContext.broadcast(
            (depths, feature_index, threshold, children, log_odds)
        )

    def probability(self, values: Column) -> Column:
        """Return the full ensemble's fraud probability, matching MLlib's floating-point rounding."""
        return 1 - 1 / (1 + F.exp(self.log_odds_after(values, [self.tree_count])[0]))

    def log_odds_after(self, values: Column, tree_counts: Sequence[int]) -> Column:
        """Return an array of the fraud log odds after each of ``tree_counts``, which must be ascending."""
        nodes = self._nodes

        @F.arrow_udf("array<double>")
        def staged_log_odds_udf(arrays: pa.Array) -> pa.Array:
            return _to_list_array(
                _FlatNodes(*nodes.value).log_odds_after(_to_matrix(arrays), tree_counts)
            )

        return staged_log_odds_udf(values)

    def contributions(self, values: Column) -> Column:
        """Return an array of each feature's contribution to the row's log odds, relative to `base_log_odds`."""
        nodes = self._nodes

        @F.arrow_udf("array<double>")
        def contributions_udf(arrays: pa.Array) -> pa.Array:
            return _to_list_array(
                _FlatNodes(*nodes.value).contributions(_to_matrix(arrays))
            )

        return contributions_udf(values)
