"""Find windows that occur exactly once across text snippets, given that identical windows share a ``core``.

A snippet holds dozens of overlapping windows in little more than the bytes of one, so snippets are shuffled
and their windows are compared locally. Snippets with a frequent core are salted into bounded groups, and
only the distinct fingerprints of those groups go through a second shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.phrases import hash_spans
from remitwatch.llm.texts import sizes_to_bounds, factorize, expand_ranges, utf8_bytes

SNIPPETS_PER_GROUP = 1_000
_SNIPPETS_PER_PASS = 4_000

_COUNTED = ["core", "print", "copies", "row", "start", "end", "asked"]


def _count_windows(groups: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return runs of unique ``asked`` windows for unsalted groups, and every distinct window for salted groups."""
    group_idx = groups["members"].value_parent_indices().to_numpy()
    row, start, is_queried, snippets = groups["members"].flatten().flatten()
    _, distinct_idx, snippet_counts = np.unique(
        factorize(snippets), return_index=True, return_counts=True
    )
    data, bounds = utf8_bytes(snippets.take(distinct_idx))
    offsets, snippet_idx = expand_ranges(bounds[:-1], bounds[1:] - window_size + 1)
    member_idx = distinct_idx[snippet_idx]
    fingerprints = hash_spans(data.tobytes(), offsets, offsets + window_size)
    cores = groups["core"].to_numpy()[group_idx[member_idx]]
    window_ids = factorize(fingerprints ^ cores)
    window_counts = np.bincount(window_ids, snippet_counts[snippet_idx]).astype(
        np.int64
    )[window_ids]

    is_unsalted = np.asarray(groups["whole"])[group_idx[member_idx]]
    is_queried = np.asarray(is_queried)[member_idx]
    is_first = np.diff(np.maximum.accumulate(window_ids), prepend=-1) > 0
    output_idx = np.flatnonzero(
        np.where(is_unsalted, is_queried & (window_counts == 1), is_first)
    )
    run_starts = np.flatnonzero(
        ~is_unsalted[output_idx] | (np.diff(offsets[output_idx], prepend=-2) > 1)
    )
    first_idx = output_idx[run_starts]
    run_lengths = np.diff(run_starts, append=len(output_idx))
    position = (
        start.to_numpy()[member_idx[first_idx]]
        + offsets[first_idx]
        - bounds[snippet_idx[first_idx]]
    )
    columns = (
        cores[first_idx],
        fingerprints[first_idx],
        window_counts[first_idx],
        row.take(member_idx[first_idx]),
        position,
        position + run_lengths,
    )
    return pa.record_batch([*columns, is_queried[first_idx]], _COUNTED)


def find_unique_windows(snippets: DataFrame, window_size: int) -> DataFrame:
    """Find the windows in ``asked`` snippets that occur exactly once across all snippets.

    Each ``snippet`` has its location (``row`` and ``start``), its ``core``, and ``peers``, the number of snippets
    with that core. The result has the ``row``, ``start`` and ``end`` of each run of consecutive window starts.
    """

    def count_partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pass_ids = (
                sizes_to_bounds(pc.list_value_length(batch["members"]).to_numpy())[:-1]
                // _SNIPPETS_PER_PASS
            )
            for offset, length in zip(
                *np.unique(pass_ids, return_index=True, return_counts=True)[1:]
            ):
                yield _count_windows(batch.slice(offset, length), window_size)

    n_groups = F.ceil(F.col("peers") / SNIPPETS_PER_GROUP)
    salted = snippets.withColumns(
        {"group": F.pmod(F.xxhash64("row", "start"), n_groups), "whole": n_groups == 1}
    )
    members = F.collect_list(F.struct("row", "start", "asked", "snippet")).alias(
        "members"
    )
    grouped = (
        salted.repartition("core", "group")
        .groupBy("core", "group", "whole")
        .agg(members)
    )
    partial_counts = grouped.mapInArrow(
        count_partition_windows, " bigint, ".join(_COUNTED) + " boolean"
    )
    passthrough_aggs = (
        F.max(name).alias(name) for name in ("row", "start", "end", "asked")
    )
    totals = partial_counts.groupBy("core", "print").agg(
        F.sum("copies").alias("copies"), *passthrough_aggs
    )
    return totals.where("copies = 1 AND asked").select("row", "start", "end")
