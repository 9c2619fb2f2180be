"""Pack documents into token sequences using shortest-pack-first histogram packing.

Only the histogram of chunk lengths is collected to the driver. It yields at most a few thousand packing *patterns*
regardless of corpus size, and each chunk is assigned a position by its rank among chunks of the same length (Krell
et al., "Efficient sequence packing without cross-contamination", 2021).
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.frames import create_local_df
from remitwatch.llm.rows import deterministic_uniform, sanitized_text, with_offset
from remitwatch.llm.texts import sizes_to_bounds, iter_chunks, bounds_to_segment_ids
from remitwatch.llm.tokens import Encoder
from remitwatch.storage import Scratch

SEQUENCE_TOKENS = 1024
ID_BYTES = 4

_PLACEMENT_SCHEMA = """length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint,
    first_offset bigint, sequence_tokens bigint"""


class Pattern(NamedTuple):
    """A layout of ``(length, num_chunks)`` runs shared by ``count`` sequences of ``tokens`` tokens each."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` of these sequences, each with one more chunk of ``length`` tokens."""
        runs = Counter(dict(self.runs))
        runs[length] += 1
        return Pattern(self.tokens + length, tuple(runs.items()), count)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack chunks longest first, adding each to the shortest sequence or starting a new one if it does not fit."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_packed = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, num_packed))
            if num_packed < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_packed)
                )
            remaining -= num_packed
        # A new sequence remains the shortest until no more chunks of this length fit.
        while remaining:
            num_chunks = min(remaining, capacity // length)
            num_sequences, remaining = divmod(remaining, num_chunks)
            heapq.heappush(
                patterns,
                Pattern(num_chunks * length, ((length, num_chunks),), num_sequences),
            )
    return sorted(patterns, reverse=True)


def _iter_placements(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a row for each run of each pattern, with its chunk rank range and starting sequence id and offset."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, num_chunks in pattern.runs:
            yield length, next_rank[length], next_rank[
                length
            ] + num_chunks * pattern.count, num_chunks, sequence_id, offset, pattern.tokens
            next_rank[length] += num_chunks * pattern.count
            offset += num_chunks * length
        sequence_id += pattern.count


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    encoded as little-endian uint32. A null or empty text yields one chunk containing only ``eos_id``. Duplicate
    rows yield duplicate chunks, and other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos = np.array([eos_id], "<u4")
        for sub_batch in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_chunks(batch["text"])
        ):
            encoded = [
                np.concatenate([encoder.ids(text), eos])
                for text in sub_batch["text"].to_pylist()
            ]
            token_counts = np.array(list(map(len, encoded)))
            bounds = sizes_to_bounds(-(-token_counts // capacity))
            row_ids = bounds_to_segment_ids(bounds)
            starts = (np.arange(len(row_ids)) - bounds[row_ids]) * capacity
            ids = pa.array(
                [
                    encoded[row_id][start : start + capacity].tobytes()
                    for row_id, start in zip(row_ids, starts)
                ]
            )
            columns = [
                sub_batch["doc_id"].take(row_ids),
                starts,
                np.minimum(token_counts[row_ids] - starts, capacity),
                token_counts[row_ids],
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def assign_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each chunk's ``sequence_id``, its ``offset`` in that sequence and the unpadded ``sequence_tokens``.

    ``chunks`` must have ``doc_id``, ``start`` and ``length``. Other columns pass through unless their names collide
    with the output columns. Sequence ids and offsets start at 0 and have no gaps. Chunks of equal length are ranked
    by a hash, so duplicate chunks each get their own position.
    """
    spark = chunks.sparkSession
    output_cols = ["sequence_id", "offset", "sequence_tokens"]
    shuffle_key = deterministic_uniform(
        "doc_id", "start", F.monotonically_increasing_id()
    )
    keyed_chunks = chunks.drop(*output_cols).select(
        "length", shuffle_key.alias("draw"), F.struct("*").alias("piece")
    )
    materialized = Scratch(spark, "pieces").keep(keyed_chunks)
    histogram = dict(materialized.groupBy("length").count().collect())
    placements = create_local_df(
        spark,
        _iter_placements(shortest_pack_first(histogram, capacity)),
        _PLACEMENT_SCHEMA,
    )

    ranked = with_offset(
        materialized,
        "rank",
        F.lit(1),
        ["length"],
        F.col("draw"),
        ["piece.doc_id", "piece.start"],
    )
    matched = ranked.join(F.broadcast(placements), "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    return matched.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        "sequence_tokens",
    )


def padded_length(num_tokens: Column, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Return the padded sequence length: ``num_tokens`` if it is a power of two, otherwise ``capacity``."""
    return F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with padded ``ids`` and per-chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    num_bytes = (ID_BYTES * padded_length(F.col("sequence_tokens"), capacity)).cast(
        "int"
    )
    sequences = assigned_chunks.groupBy("sequence_id", "sequence_tokens").agg(
        sorted_chunks
    )
    return sequences.select(
        "sequence_id",
        "sequence_tokens",
        F.rpad(
            concatenated_ids, num_bytes, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
