"""Range partitioning of ordered rows into contiguous ranges of similar size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.frames import create_local_df
from remitwatch.operators.skew import (
    KEY_HASH,
    PIECE,
    PIECES,
    ROW_HASH,
    HotKeys,
    KeyedFrame,
    find_hot_keys,
    key_hash,
    explode_key_hashes,
)
from remitwatch.storage import materialize

RANGE_ID = "_stretch"

_EDGES = "_edges"
_FIRST_SPLIT = "_first_piece"
_SAMPLES_PER_RANGE = 32


def quantile_edges(value: Column | str, num_ranges: int) -> Column:
    """Build an aggregate for the ``num_ranges - 1`` ascending boundaries that split a group into near-equal ranges."""
    percentiles = F.expr(
        f"array({', '.join(f'{i / num_ranges!r}D' for i in range(1, num_ranges))})"
    )
    return F.percentile_approx(value, percentiles, max(100, 4 * num_ranges))


def is_edge_sample(ranges_per_row: Column | float) -> Column:
    """Return a predicate that samples a few rows per range to estimate boundaries, as a range partitioner does.

    A quantile sketch of all rows, accurate enough for thousands of ranges, would be nearly as large as the data.
    The boundaries only affect load balancing: every row is processed in its range regardless of the sample.
    """
    return F.rand(seed=0) < _SAMPLES_PER_RANGE * ranges_per_row


def with_edge_count(
    df: DataFrame,
    output_col: str,
    edges: Column,
    value: Column,
    max_edges: int,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the number of ``edges`` less than ``value`` (or equal to it, if ``inclusive``).

    ``edges`` is an ascending array of at most ``max_edges`` elements; a null array yields 0. This is a
    binary search with one projection per step, which keeps it inside whole-stage code generation.
    Do not filter on the count: predicate pushdown would double the expression size at every step.
    """
    result = df.withColumn(output_col, F.lit(0))
    for step in (1 << bit for bit in reversed(range(max_edges.bit_length()))):
        edge = F.get(edges, F.col(output_col) + (step - 1))
        should_advance = edge <= value if inclusive else edge < value
        result = result.withColumn(
            output_col, F.col(output_col) + F.when(should_advance, step).otherwise(0)
        )
    return result


@dataclass(frozen=True)
class KeyRanges:
    """Range boundaries that divide each hot key into contiguous splits, ordered by a ``position`` column."""

    busy: HotKeys
    position: str
    edges: DataFrame

    def assign(self, df: DataFrame, spread_ties: bool = False) -> DataFrame:
        """Add each row's split index (`PIECE`) and the number of splits for its key (`PIECES`).

        A position equal to a boundary spans several splits. Its rows go to the last of them by default. With
        ``spread_ties`` they are distributed across those splits by row hash, which also handles skewed positions.
        """
        edges = F.col(_EDGES)
        position = F.col(self.position)
        max_splits = max(self.busy.pieces.values())
        split_df = df.join(
            F.broadcast(self.edges), key_hash(self.busy.keys) == F.col(KEY_HASH), "left"
        )
        split_df = with_edge_count(
            split_df, PIECE, edges, position, max_splits, inclusive=True
        )
        if spread_ties:
            split_df = with_edge_count(
                split_df, _FIRST_SPLIT, edges, position, max_splits
            )
            first = F.col(_FIRST_SPLIT)
            split_df = split_df.withColumn(
                PIECE, first + F.pmod(ROW_HASH, F.col(PIECE) - first + 1).cast("int")
            )
        num_splits = F.coalesce(F.array_size(edges), F.lit(0)) + 1
        return split_df.withColumn(PIECES, num_splits).drop(
            KEY_HASH, _EDGES, _FIRST_SPLIT
        )

    def assign_stretches(self, df: DataFrame) -> DataFrame:
        """Add each row's `RANGE_ID` and its split index within that range.

        Range IDs increase with position, and tied rows share an ID. A position equal to a boundary gets its own
        range, salted by row hash. The more boundaries it matches, the more splits it gets.
        """
        edges = F.col(_EDGES)
        position = F.col(self.position)
        max_splits = max(self.busy.pieces.values())
        split_df = df.join(
            F.broadcast(self.edges), key_hash(self.busy.keys) == F.col(KEY_HASH), "left"
        )
        split_df = with_edge_count(
            split_df, PIECE, edges, position, max_splits, inclusive=True
        )
        split_df = with_edge_count(split_df, _FIRST_SPLIT, edges, position, max_splits)
        first, last = F.col(_FIRST_SPLIT), F.col(PIECE)
        result = split_df.withColumns(
            {
                RANGE_ID: first + last,
                PIECE: F.pmod(ROW_HASH, last - first + 1).cast("int"),
            }
        )
        return result.drop(KEY_HASH, _EDGES, _FIRST_SPLIT)


def find_key_ranges(
    inputs: Sequence[KeyedFrame],
    position_col: str,
    hot_key_sets: Sequence[HotKeys] = (),
) -> list[KeyRanges | None]:
    """Compute per-key quantile ranges for the hot keys of each distinct set of key columns, or None if it has none.

    There is at most one boundary per split, so the limit on splits also caps the number of boundaries.
    Pass precomputed ``hot_key_sets`` to skip hot key detection.
    """
    hot_key_sets = hot_key_sets or find_hot_keys(*inputs)
    key_stats = [
        (hashed_key, hot_keys.pieces[hashed_key], size)
        for hot_keys in hot_key_sets
        for hashed_key, size in hot_keys.sizes.items()
    ]
    if not key_stats:
        return [None] * len(hot_key_sets)
    hashes = explode_key_hashes(inputs, position_col)
    max_splits = max(num_splits for _, num_splits, _ in key_stats)
    hot_keys_df = create_local_df(
        hashes.sparkSession, key_stats, f"{KEY_HASH} bigint, {PIECES} int, _size bigint"
    )
    quantiles = (
        hashes.join(F.broadcast(hot_keys_df), KEY_HASH)
        .where(is_edge_sample(F.col(PIECES) / F.col("_size")))
        .groupBy(KEY_HASH, PIECES)
        .agg(quantile_edges(position_col, max_splits).alias(_EDGES))
    )
    downsampled_edges = F.transform(
        F.sequence(F.lit(1), F.col(PIECES) - 1),
        lambda split_index: F.get(
            _EDGES,
            (split_index.cast("bigint") * max_splits / F.col(PIECES)).cast("int") - 1,
        ),
    )
    edges = materialize(
        quantiles.select(KEY_HASH, downsampled_edges.alias(_EDGES)), "range-edges"
    )
    return [
        KeyRanges(hot_keys, position_col, edges) if hot_keys else None
        for hot_keys in hot_key_sets
    ]
