"""Bootstrap resampling of ranking metrics without duplicating rows.

The metrics depend only on the row count in each *cell* of the ranking: either a score with at least one fraud, or
the run of legitimate rows between two such scores. Sampling rows with replacement is equivalent to a multinomial
draw of these counts. The draw is exact and has two stages, across chunks of cells and then within each chunk, so
that no task holds an entire ranking.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.arithmetic import ratio
from remitwatch.functions.decisions import is_alert
from remitwatch.operators.ranking import ALL_ROWS, score_curve
from remitwatch.operators.skew import broadcast_if_small
from remitwatch.storage import materialize

METRICS = ("precision", "recall", "f1", "roc_auc", "average_precision")

FRAUDS_PER_CHUNK = 1_000
_RESAMPLES_PER_BLOCK = 100
_SUMS = ("frauds", "legitimate", "tp", "fp", "ordered_pairs", "precision_sum")


def _build_score_chunks(
    scored_df: DataFrame, thresholds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pack each group's cells, in descending score order, into one row of arrays per chunk."""
    cutoffs = broadcast_if_small(
        thresholds.select(*keys, F.col("threshold").alias("cutoff"))
    )
    alert = is_alert(F.col("threshold"), F.col("cutoff"))
    cell_key = F.struct(
        ALL_ROWS.tp.alias("tp"),
        (ALL_ROWS.frauds == 0).alias("between"),
        (~alert).alias("passed"),
    )
    cells = (
        score_curve(scored_df, keys)
        .join(cutoffs, list(keys))
        .groupBy(*keys, cell_key.alias("cell"))
    )
    cell_counts = cells.agg(
        F.sum("frauds").alias("frauds"), F.sum("legitimate").alias("legitimate")
    )
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("cell", "frauds", "legitimate"))
    )
    return cell_counts.groupBy(
        *keys, F.floor(F.col("cell.tp") / FRAUDS_PER_CHUNK).alias("chunk")
    ).agg(
        F.concat(sorted_cells["frauds"], sorted_cells["legitimate"]).alias("counts"),
        sorted_cells["cell"]["passed"].alias("passed"),
        F.array(F.sum("frauds"), F.sum("legitimate")).alias("totals"),
    )


def compute_bootstrap_metrics(
    scored_df: DataFrame,
    thresholds: DataFrame,
    keys: Sequence[str],
    resamples: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Compute `METRICS` per group and ``resample`` at the group's ``threshold``, skipping single-class resamples."""

    def sample_across_chunks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk")
        totals = np.concatenate(pdf["totals"].to_list())
        rng = np.random.default_rng(pdf["seed"].iloc[0])
        draws = rng.multinomial(
            totals.sum(), totals / totals.sum(), _RESAMPLES_PER_BLOCK
        ).T.reshape(len(pdf), -1)
        return pdf.drop(columns="totals").assign(
            drawn=list(draws), above=list(draws.cumsum(axis=0) - draws)
        )

    def sample_within_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in (row for batch in batches for row in batch.to_dict("records")):
            counts = chunk["counts"].reshape(2, 1, -1)
            rng = np.random.default_rng([chunk["seed"], 1 + chunk["chunk"]])
            probabilities = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
            draws = rng.multinomial(chunk["drawn"].reshape(2, -1), probabilities)
            (frauds, legitimate), (tp, fp) = draws, draws.cumsum(axis=2) + chunk[
                "above"
            ].reshape(2, -1, 1)
            terms = (
                *draws,
                *(draws * ~chunk["passed"]),
                legitimate * (tp - frauds / 2),
                tp / (tp + fp).clip(1) * frauds,
            )
            sums = {
                name: term.sum(axis=1, dtype=float) for name, term in zip(_SUMS, terms)
            }
            resample_ids = chunk["first"] + np.arange(_RESAMPLES_PER_BLOCK)
            yield pd.DataFrame(
                {**{key: chunk[key] for key in keys}, "resample": resample_ids, **sums}
            )

    chunks = materialize(
        _build_score_chunks(scored_df, thresholds, keys), "ranking-chunks"
    )
    block_start = F.explode(
        F.sequence(F.lit(0), F.lit(resamples - 1), F.lit(_RESAMPLES_PER_BLOCK))
    )
    blocks = chunks.select(*keys, "chunk", "totals", block_start.alias("first"))
    blocks = blocks.withColumn(
        "seed", F.shiftrightunsigned(F.xxhash64(*keys, "first", F.lit(seed)), 1)
    )
    draws_schema = f"{blocks.drop('totals').schema.toDDL()}, drawn array<bigint>, above array<bigint>"
    draws = blocks.groupBy(*keys, "first").applyInPandas(
        sample_across_chunks, draws_schema
    )
    sum_schema = ", ".join(
        [
            chunks.select(*keys).schema.toDDL(),
            "resample bigint",
            *(f"{n} double" for n in _SUMS),
        ]
    )
    partial_sums = draws.join(chunks, [*keys, "chunk"]).mapInPandas(
        sample_within_chunks, sum_schema
    )

    sums = partial_sums.groupBy(*keys, "resample").agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )
    frauds, legitimate, tp, fp, ordered_pairs, precision_sum = map(F.col, _SUMS)
    return sums.where(
        (F.col("resample") < resamples) & (frauds > 0) & (legitimate > 0)
    ).select(
        *keys,
        "resample",
        ratio(tp, tp + fp).alias("precision"),
        (tp / frauds).alias("recall"),
        (2 * tp / (tp + fp + frauds)).alias("f1"),
        (ordered_pairs / (frauds * legitimate)).alias("roc_auc"),
        (precision_sum / frauds).alias("average_precision"),
    )
