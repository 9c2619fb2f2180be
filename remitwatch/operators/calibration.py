"""Isotonic calibration: the least-squares non-decreasing mapping from score to fraud rate.

The pool adjacent violators algorithm (PAVA) gives the same steps regardless of merge order. Large groups
are therefore pooled per score range first, and only the few resulting steps are merged in a single task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitwatch.functions.summaries import min_combiner
from remitwatch.operators.inputs import LABEL
from remitwatch.operators.ranges import find_key_ranges
from remitwatch.operators.running import POSITION, Events, attach_prior_summaries


def _pool_adjacent_violators(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent points in each group until the fraud rate is strictly increasing in ``score``."""

    def pool_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("score")
        frauds = group["frauds"].to_numpy()
        sizes = group["size"].to_numpy()
        run_starts = np.flatnonzero(np.diff(frauds / sizes, prepend=-1.0) > 0)
        runs = (
            run_starts,
            np.add.reduceat(frauds, run_starts),
            np.add.reduceat(sizes, run_starts),
        )
        steps: list[tuple[int, int, int]] = []
        for start, fraud_count, size in zip(*(values.tolist() for values in runs)):
            while steps and steps[-1][1] * size >= fraud_count * steps[-1][2]:
                start, prev_fraud_count, prev_size = steps.pop()
                fraud_count = fraud_count + prev_fraud_count
                size = size + prev_size
            steps.append((start, fraud_count, size))
        starts, step_frauds, step_sizes = (pa.array(values) for values in zip(*steps))
        start_rows = group.drop_columns(["frauds", "size"]).take(starts)
        return start_rows.append_column("frauds", step_frauds).append_column(
            "size", step_sizes
        )

    return points.groupBy(*keys).applyInArrow(pool_group, points.schema.toNullable())


def fit_calibration(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a step function per group, mapping scores in [``from_score``, ``below_score``) to ``calibrated_score``."""
    points = scored_df.groupBy(*keys, "score").agg(
        F.sum(LABEL).alias("frauds"), F.count("*").alias("size")
    )
    (ranges,) = find_key_ranges([(scored_df, keys)], "score")
    if ranges:
        points = _pool_adjacent_violators(ranges.assign(points), ranges.busy.piece_keys)
    upper_bound = F.lead("score", default=float("inf")).over(
        Window.partitionBy(*keys).orderBy("score")
    )
    return _pool_adjacent_violators(points, keys).select(
        *keys,
        F.col("score").alias("from_score"),
        upper_bound.alias("below_score"),
        (F.col("frauds") / F.col("size")).alias("calibrated_score"),
    )


def calibrate(df: DataFrame, steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``calibrated_score`` from the lowest step whose upper bound exceeds the score; null if there are no steps."""
    bounds = steps.select(
        *keys, (0.0 - F.col("below_score")).alias(POSITION), "calibrated_score"
    )
    return attach_prior_summaries(
        df,
        0.0 - F.col("score"),
        Events(bounds, keys, {"calibrated_score": min_combiner}),
    )
