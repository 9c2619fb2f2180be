"""Approximate metrics from binned scores, for holdout sets where the full threshold curve is too expensive.

Each group's scores are binned at the quantiles of its *fraud* scores. Each bin then holds about 0.1% of
the fraud rows regardless of the score distribution, which bounds the error of every metric. Only the
per-bin counts are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.operators.inputs import LABEL
from remitwatch.operators.ranges import quantile_edges, with_edge_count
from remitwatch.operators.ranking import ALL_ROWS, find_best_thresholds, summary_curve
from remitwatch.operators.skew import coalesce_for_sketch, salted_left_join
from remitwatch.settings import RECALL_FLOOR
from remitwatch.storage import new_scratch_path, store_with_count

BINS = 1024

# Bin edges take 8 kB per group.
MOST_BROADCAST_GROUPS = 4000

# Number of bins on either side of the recall floor that keep exact scores, to allow for quantile approximation error.
_EXACT_BINS = 2


def _with_bins(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's bin ``edges`` and the row's ``bin`` index, which is the number of edges at or below its score."""
    fraud_df = coalesce_for_sketch(scored.where(F.col(LABEL) == 1))
    edges = fraud_df.groupBy(*keys).agg(
        F.array_prepend(quantile_edges("score", BINS), F.min("score")).alias("edges")
    )
    edges, group_count = store_with_count(
        edges, new_scratch_path(scored.sparkSession, "score-edges")
    )
    if group_count <= MOST_BROADCAST_GROUPS:
        with_edges = scored.join(F.broadcast(edges), list(keys), "left")
    else:
        with_edges = salted_left_join(scored, (edges, keys))
    return with_edge_count(
        with_edges, "bin", F.col("edges"), F.col("score"), BINS, inclusive=True
    )


def estimate_ranking(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact class counts and estimate ROC-AUC to within 0.001 and average precision to within 0.01.

    A score equal to a bin edge gets its own bin, so heavily tied scores stay exact.
    """
    on_edge = F.get("edges", F.col("bin") - 1).eqNullSafe(F.col("score"))
    binned = _with_bins(scored, keys).withColumn(
        "score", 2 * F.col("bin") - on_edge.cast("int")
    )
    return summary_curve(binned, keys).groupBy(*keys).agg(*ALL_ROWS.ranking())


def estimate_thresholds(
    scored: DataFrame, keys: Sequence[str], recall_floor: float = RECALL_FLOOR
) -> DataFrame:
    """Return a near-optimal threshold, with its exact precision and recall, for each group that contains fraud.

    Scores are rounded down to their bin's lower edge, which keeps the counts at each edge exact. Scores near
    the recall floor are not rounded, since the best threshold is often the highest one that meets the floor.
    """
    floor_bin = math.ceil((1 - recall_floor) * BINS)
    near_floor = F.abs(F.col("bin") - floor_bin) <= _EXACT_BINS
    lower_edge = F.coalesce(F.get("edges", F.col("bin") - 1), F.lit(0.0))
    binned = _with_bins(scored, keys).withColumn(
        "score", F.when(near_floor, F.col("score")).otherwise(lower_edge)
    )
    return find_best_thresholds(summary_curve(binned, keys), keys, recall_floor)
