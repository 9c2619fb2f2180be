"""Distributed suffix array construction with the difference-cover algorithm DC3.

Suffixes at positions 1 and 2 modulo 3 form the *sample*. Their leading triples are sorted and ranked, the rank
sequences are sorted recursively, and the non-sample suffixes are merged in (Kärkkäinen, Sanders and Burkhardt,
"Linear work suffix array construction", 2006). The merge is range-partitioned into buckets by splitters, as in
Kulla and Sanders, "Scalable parallel suffix array construction", 2007.

Each input row has a unique, non-negative ``sequence`` id and a ``symbols`` array of longs. Suffixes never cross
sequence boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitwatch.llm.rows import deterministic_uniform
from remitwatch.operators.skew import num_splits_for
from remitwatch.storage import Scratch

# Sentinel for positions past the end of a sequence. It must not be used as a symbol.
END = -(1 << 63)

# Each bucket is merged in memory by one task. Every task receives all splitters, at about 50 bytes each.
SUFFIXES_PER_BUCKET = 500_000
MOST_SPLITTERS = 600_000
# Oversampling factor for splitter selection. At this value, bucket sizes vary by about 20%.
_DRAWS_PER_BUCKET = 32

_TRIPLE = ["first", "second", "third"]
_SUFFIX = ["sequence", "position"]
# Sort keys for comparing a non-sample suffix with a sample suffix of residue 1 or 2. The last key is the rank at
# an offset where both suffixes are in the sample.
_KEYS_AGAINST = {1: ["first", "next_rank"], 2: ["first", "second", "later_rank"]}
_BUCKET_SHIFT = 40


def _at(array_col: str, offset: int) -> Column:
    return F.coalesce(F.get(array_col, F.col("position") + offset), F.lit(END))


def _is_sampled() -> Column:
    return F.col("position") % 3 != 0


def collect_by_position(value_col: str) -> Column:
    """Aggregate a sequence's values into an array ordered by position."""
    return F.sort_array(F.collect_list(F.struct("position", value_col)))[value_col]


def _count_up_to(
    suffixes: pd.DataFrame, sample: pd.DataFrame, sort_keys: list[str]
) -> np.ndarray:
    order = np.lexsort(
        [
            np.concatenate([sample[key], suffixes[key]])
            for key in reversed(sort_keys + _SUFFIX)
        ]
    )
    counts = np.empty(len(order), np.int64)
    counts[order] = np.cumsum(order < len(sample))
    return counts[len(sample) :]


def _rank_against_sample(suffixes: pd.DataFrame, sample: pd.DataFrame) -> np.ndarray:
    """Count the suffixes in ``sample`` that sort at or before each suffix."""
    is_sampled = (suffixes["position"] % 3 != 0).to_numpy()
    counts = np.zeros(len(suffixes), np.int64)
    counts[is_sampled] = _count_up_to(suffixes[is_sampled], sample, ["rank"])
    for residue, sort_keys in _KEYS_AGAINST.items():
        counts[~is_sampled] += _count_up_to(
            suffixes[~is_sampled], sample[sample["position"] % 3 == residue], sort_keys
        )
    return counts


def _choose_splitters(suffixes: DataFrame, size: int) -> pd.DataFrame:
    """Return sorted sample suffixes that partition all ``size`` suffixes into balanced buckets.

    The choice of splitters does not affect the final suffix order.
    """
    num_buckets = min(
        max(num_splits_for(suffixes.sparkSession, size), size // SUFFIXES_PER_BUCKET),
        MOST_SPLITTERS,
    )
    candidates = suffixes.where(
        _is_sampled()
        & (
            deterministic_uniform(*_SUFFIX) * (2 * size / 3)
            < num_buckets * _DRAWS_PER_BUCKET
        )
    )
    sorted_candidates = candidates.orderBy("rank", *_SUFFIX)
    return (
        sorted_candidates.where(
            F.monotonically_increasing_id() % _DRAWS_PER_BUCKET == 0
        )
        .toArrow()
        .to_pandas()
    )


def _assign_buckets(suffixes: pd.DataFrame, splitters: pd.DataFrame) -> np.ndarray:
    """Return each suffix's bucket id: the number of splitters that sort at or before it.

    Only splitters that tie on the first symbol need a full comparison.
    """
    splitter_symbols = splitters["first"].to_numpy()
    first_symbols = suffixes["first"].to_numpy()
    bucket_ids = np.searchsorted(splitter_symbols, first_symbols)
    is_tied = bucket_ids < np.searchsorted(splitter_symbols, first_symbols, "right")
    tied_splitters = splitters[splitters["first"].isin(first_symbols[is_tied])]
    bucket_ids[is_tied] += _rank_against_sample(
        suffixes[is_tied], tied_splitters
    ) - np.searchsorted(tied_splitters["first"], first_symbols[is_tied])
    return bucket_ids


def _merge_bucket(suffixes: pd.DataFrame) -> pd.DataFrame:
    is_non_sample = suffixes["position"] % 3 == 0
    sample_ranks = _rank_against_sample(suffixes, suffixes[~is_non_sample])
    merged = suffixes.iloc[
        np.lexsort(
            [suffixes["next_rank"], suffixes["first"], is_non_sample, sample_ranks]
        )
    ]
    return merged[_SUFFIX].assign(
        rank=(merged["bucket"].to_numpy() << _BUCKET_SHIFT) + np.arange(len(merged))
    )


def _rank_sample(sequences: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
    """Rank sample suffixes by their leading triples, recursing on the ranks to break ties up to ``depth``."""
    symbols = sequences.select(
        "sequence", "symbols", F.posexplode("symbols").alias("position", "first")
    )
    next_symbols = _at("symbols", 1).alias("second"), _at("symbols", 2).alias("third")
    triples = symbols.where(_is_sampled()).select(*_SUFFIX, "first", *next_symbols)
    triple_counts = triples.groupBy(*_TRIPLE).count().orderBy(*_TRIPLE)
    ranked_triples = triple_counts.withColumn("rank", F.monotonically_increasing_id())
    rank_lookup, metrics = scratch.measured(ranked_triples, most=F.max("count"))
    ranked_sample = triples.join(rank_lookup, _TRIPLE).select(*_SUFFIX, "rank")
    if depth <= 3 or (metrics["most"] or 0) <= 1:
        return ranked_sample

    by_residue = ranked_sample.groupBy(
        F.expr("2 * sequence + position % 3 - 1").alias("sequence")
    )
    reduced = scratch.keep(by_residue.agg(collect_by_position("rank").alias("symbols")))
    scratch.release(rank_lookup)
    return rank_suffixes(reduced, -(-depth // 3), scratch).selectExpr(
        "sequence DIV 2 AS sequence",
        "int(3 * position + sequence % 2 + 1) AS position",
        "rank",
    )


def rank_suffixes(sequences: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
    """Return ``sequence``, ``position`` and a unique ``rank`` for every suffix of the materialised ``sequences``.

    Suffixes are ordered by their first ``depth`` symbols, with ties broken arbitrarily. For a full sort, set
    ``depth`` to the maximum sequence length. The result depends on tables in ``scratch``.
    """
    sample_ranks = (
        _rank_sample(sequences, depth, scratch)
        .groupBy("sequence")
        .agg(collect_by_position("rank").alias("ranks"))
    )
    symbols = sequences.join(sample_ranks, "sequence", "left").select(
        "*", F.posexplode("symbols").alias("position", "first")
    )

    def rank_at(offset: int) -> Column:
        position = F.col("position") + offset
        rank = F.get("ranks", (position - F.floor(position / 3) - 1).cast("int"))
        return F.coalesce(F.when(position % 3 != 0, rank), F.lit(END))

    rank_cols = (
        rank_at(offset).alias(name)
        for offset, name in enumerate(["rank", "next_rank", "later_rank"])
    )
    suffixes, num_suffixes = scratch.counted(
        symbols.select(*_SUFFIX, "first", _at("symbols", 1).alias("second"), *rank_cols)
    )
    splitters = _choose_splitters(suffixes, num_suffixes)

    def add_bucket_column(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.assign(bucket=_assign_buckets(batch, splitters)) for batch in batches
        )

    bucketed = suffixes.mapInPandas(
        add_bucket_column, f"{suffixes.schema.toDDL()}, bucket bigint"
    )
    return bucketed.groupBy("bucket").applyInPandas(
        _merge_bucket, "sequence bigint, position int, rank bigint"
    )


def _common_prefix_length(prefix: Column, other: Column) -> Column:
    mismatches = F.zip_with(prefix, other, lambda left, right: ~left.eqNullSafe(right))
    return F.when(prefix == other, F.size(prefix)).otherwise(
        F.array_position(mismatches, True).cast("int") - 1
    )


def find_longest_repeats(
    sequences: DataFrame, depth: int, scratch: Scratch
) -> DataFrame:
    """Return a ``matched`` array per ``sequence``: the longest repeat length at each position, capped at ``depth``.

    A suffix shares its longest common prefix (LCP) with one of its two neighbours in the suffix array. The first
    suffix of each bucket is replicated to the previous bucket so that every adjacent pair is compared.
    """
    prefix = F.slice("symbols", F.col("position") + 1, depth).alias("prefix")
    bucket, prev_rank_bucket = (
        F.shiftright(F.col("rank") - offset, _BUCKET_SHIFT) for offset in (0, 1)
    )
    ranked = rank_suffixes(sequences, depth, scratch).join(sequences, "sequence")
    bucketed = ranked.select(
        *_SUFFIX,
        "rank",
        prefix,
        F.explode(F.sequence(prev_rank_bucket, bucket)).alias("bucket"),
    )
    rank_window = Window.partitionBy("bucket").orderBy("rank")
    with_previous = bucketed.withColumn("previous", F.lag("prefix").over(rank_window))
    with_lcp = with_previous.withColumn(
        "common", _common_prefix_length(F.col("prefix"), F.col("previous"))
    )
    neighbour_lcp = with_lcp.select(
        *_SUFFIX,
        F.greatest("common", F.lead("common").over(rank_window), F.lit(0)).alias(
            "common"
        ),
    )
    max_lcp = (
        neighbour_lcp.repartition("sequence")
        .groupBy(*_SUFFIX)
        .agg(F.max("common").alias("matched"))
    )
    return max_lcp.groupBy("sequence").agg(
        collect_by_position("matched").alias("matched")
    )
