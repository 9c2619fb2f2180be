"""Byte-exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A suffix array with one row per byte would shuffle a hundred times the corpus size. Its symbols are therefore the
hashes of `phrases`, which match wherever the text does:

1. A phrase that occurs once cannot be part of a repeat, so only runs of recurring phrases become sequences. Each
   distinct run is included at most twice, however many copies there are.
2. Adjacent entries in the `suffix_array` of these runs give the longest repeat at each phrase. Repeats that reach
   the minimum length are removed.
3. A repeat rarely ends on a phrase boundary. Windows near its ends that have a repeated core are compared by
   fingerprint with all windows whose core has the same prefix.

Phrase hashes and fingerprints are 63 bits, and a collision matters only if the neighbouring hashes also match.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.phrases import PhraseParser, merge_spans
from remitwatch.llm.rows import (
    ROW_KEY,
    prefilter_for_join,
    row_key,
    unused_column_name,
    with_struct_fields,
)
from remitwatch.llm.single_windows import find_unique_windows
from remitwatch.llm.suffix_array import collect_by_position, find_longest_repeats
from remitwatch.llm.texts import (
    sizes_to_bounds,
    to_list_array,
    apply_text_kernel,
    expand_ranges,
    splitmix64_mix,
    to_struct_array,
)
from remitwatch.operators.skew import broadcast_if_small, salted_left_join
from remitwatch.storage import Scratch

WINDOWS_PER_BLOCK = 1 << 16

_SPANS = "array<struct<start bigint, end bigint>>"
_CANDIDATES = "array<struct<start bigint, end bigint, core bigint, undecided boolean>>"


def _iter_numpy_arrays(lists: pa.Array) -> Iterator[np.ndarray]:
    return (row.values.to_numpy() for row in lists)


def _unpack_struct_list(row: pa.ListScalar) -> list[np.ndarray]:
    """Convert a list of structs to one array per field."""
    return [field.to_numpy(zero_copy_only=False) for field in row.values.flatten()]


def _pack_struct_lists(rows: list[tuple[np.ndarray, ...]], *names: str) -> pa.Array:
    """Build a list of structs from each row's field arrays; the inverse of `_unpack_struct_list`."""
    structs = to_struct_array(**dict(zip(names, map(np.concatenate, zip(*rows)))))
    return to_list_array(structs, sizes_to_bounds([len(row[0]) for row in rows]))


def _split_into_blocks(texts: DataFrame, window_size: int) -> DataFrame:
    """Split texts into overlapping blocks to bound downstream row size. Each window is in exactly one ``block``."""
    last_start = F.length("bytes") - window_size
    offsets = F.explode(F.sequence(F.lit(0), last_start, F.lit(WINDOWS_PER_BLOCK)))
    content = F.substring(
        "bytes", F.col("offset") + 1, WINDOWS_PER_BLOCK + window_size - 1
    )
    exploded = texts.where(last_start >= 0).withColumn("offset", offsets)
    return exploded.select(
        F.struct(ROW_KEY, "offset").alias("block"), content.alias("bytes")
    )


def _parse_phrases(parser: PhraseParser) -> Column:
    def parse_batch(texts: pa.Array) -> pa.Array:
        columns = zip(*map(parser.parse, texts.to_pylist()))
        names, cuts, chosen_from = (
            to_list_array(
                np.concatenate(arrays), sizes_to_bounds(list(map(len, arrays)))
            )
            for arrays in columns
        )
        return to_struct_array(names=names, cuts=cuts, chosen_from=chosen_from)

    return apply_text_kernel(
        parse_batch,
        "names array<bigint>, cuts array<bigint>, chosen_from array<bigint>",
        F.col("bytes"),
    )


def _find_recurring_runs(
    parsed_blocks: DataFrame, parser: PhraseParser, scratch: Scratch
) -> DataFrame:
    """Find maximal runs of recurring phrases long enough for a core, as ``row``, ``first`` phrase and ``symbols``."""
    phrases = parsed_blocks.select(
        "row", "cuts", F.posexplode("names").alias("position", "name")
    )
    phrase_size = F.get("cuts", F.col("position") + 1) - F.get(
        "cuts", F.col("position")
    )
    # Spark splits a hot phrase's skewed partition only if the other side of the join is not an aggregate.
    recurring = scratch.keep(
        phrases.groupBy("name").count().where("count > 1").select("name")
    ).hint("shuffle_hash")
    occurrences = phrases.select(
        "row", "position", "name", phrase_size.alias("size")
    ).join(recurring, "name", "semi")
    run_id = F.expr("position - row_number() OVER (PARTITION BY row ORDER BY position)")
    runs = occurrences.withColumn("run", run_id).groupBy("row", "run")
    run_summaries = runs.agg(
        F.min("position").alias("first"),
        collect_by_position("name").alias("symbols"),
        F.sum("size"),
    )
    return run_summaries.where(F.col("sum(size)") >= parser.least_core).select(
        "row", "first", "symbols"
    )


def _match_runs(
    parsed_blocks: DataFrame, parser: PhraseParser, depth: int, scratch: Scratch
) -> DataFrame:
    """Return the ``runs`` of each ``row``, with the length of the longest repeat starting at each phrase."""
    suffix_scratch = Scratch(parsed_blocks.sparkSession, "suffix-array")
    runs, n_runs = suffix_scratch.counted(
        _find_recurring_runs(parsed_blocks, parser, suffix_scratch)
    )
    distinct_runs = runs.groupBy("symbols").agg(
        F.sequence(F.lit(1), F.least(F.count("*"), F.lit(2))).alias("copies")
    )
    capped_runs = distinct_runs.select("symbols", F.explode("copies").alias("copy"))
    sequences = suffix_scratch.keep(
        capped_runs.withColumn("sequence", F.monotonically_increasing_id())
    )
    repeats = find_longest_repeats(sequences.drop("copy"), depth, suffix_scratch).join(
        sequences.where("copy = 1"), "sequence"
    )
    joined = salted_left_join(
        runs, (repeats.select("symbols", "matched"), ["symbols"]), row_count=n_runs
    )
    matched_runs = scratch.keep(
        joined.groupBy("row").agg(
            F.collect_list(F.struct("first", "matched")).alias("runs")
        )
    )
    suffix_scratch.release_all()
    return matched_runs


def _resolve_spans(parser: PhraseParser, depth: int) -> Column:
    """Compute the confirmed repeat spans (``sure``) and the candidate windows that have a repeated core.

    Candidates that extend beyond the confirmed spans are flagged ``undecided``.
    """

    def resolve_block(
        names: np.ndarray,
        cuts: np.ndarray,
        chosen_from: np.ndarray,
        runs: pa.ListScalar,
    ) -> tuple:
        match_lengths = np.zeros(len(names), np.int64)
        for first, lengths in zip(*_unpack_struct_list(runs)):
            match_lengths[first : first + len(lengths)] = lengths
        ends = cuts[np.arange(len(names)) + match_lengths]
        long_enough = ends - cuts[:-1] >= parser.window
        confirmed_start, confirmed_end = merge_spans(
            cuts[:-1][long_enough], ends[long_enough]
        )

        phrase_idx, start, end = parser.candidates(
            cuts,
            chosen_from,
            np.where(match_lengths < depth, match_lengths, len(names)),
        )
        covered_end = np.append(0, confirmed_end)[
            np.searchsorted(confirmed_start, start, "right")
        ]
        core_hash = (
            splitmix64_mix(names[phrase_idx].view(np.uint64)).view(np.int64)
            ^ names[phrase_idx + 1]
        )
        return (confirmed_start, confirmed_end), (
            start,
            end,
            core_hash,
            covered_end < end - 1 + parser.window,
        )

    @F.arrow_udf(f"sure {_SPANS}, candidates {_CANDIDATES}")
    def resolve_batch(
        names: pa.Array, cuts: pa.Array, chosen_from: pa.Array, runs: pa.Array
    ) -> pa.Array:
        confirmed, candidates = zip(
            *map(
                resolve_block,
                _iter_numpy_arrays(names),
                _iter_numpy_arrays(cuts),
                _iter_numpy_arrays(chosen_from),
                runs,
            )
        )
        return to_struct_array(
            sure=_pack_struct_lists(confirmed, "start", "end"),
            candidates=_pack_struct_lists(
                candidates, "start", "end", "core", "undecided"
            ),
        )

    return resolve_batch("names", "cuts", "chosen_from", "runs")


def _extract_snippets(
    blocks: DataFrame, resolved: DataFrame, window_size: int, scratch: Scratch
) -> DataFrame:
    """Extract the bytes of all undecided windows and of every other window that shares a core with one."""
    candidates = resolved.select("block", "row", F.inline("candidates"))
    core_stats = candidates.groupBy("core").agg(
        F.count("*").alias("peers"), F.max("undecided").alias("open")
    )
    to_compare = candidates.join(scratch.keep(core_stats.where("open")), "core")
    candidate_list = F.collect_list(
        F.struct("start", "end", "core", "peers", F.col("undecided").alias("asked"))
    )
    block_candidates = scratch.keep(
        to_compare.groupBy("block", "row").agg(candidate_list.alias("of"))
    )

    def slice_block(
        data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> list[bytes | None]:
        """Slice out snippets, nulling copies after the second: two already prove that no window in it is unique."""
        counts, snippets = Counter(), []
        for start, end in zip(starts.tolist(), ends.tolist()):
            snippet = data[start : end + window_size - 1]
            counts[snippet] += 1
            snippets.append(snippet if counts[snippet] <= 2 else None)
        return snippets

    def slice_batch(batch: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array(
            map(
                slice_block,
                batch.to_pylist(),
                _iter_numpy_arrays(starts),
                _iter_numpy_arrays(ends),
            ),
            pa.list_(pa.binary()),
        )

    snippets = apply_text_kernel(
        slice_batch, "array<binary>", F.col("bytes"), "of.start", "of.end"
    ).alias("snippet")
    joined = (
        prefilter_for_join(blocks, block_candidates, "block")
        .join(block_candidates, "block")
        .select("row", "of", snippets)
    )
    return (
        joined.select("row", F.inline(F.arrays_zip("of", "snippet")))
        .select("row", "of.*", "snippet")
        .dropna()
    )


def _spans_to_remove(window_size: int) -> Column:
    """Merge the confirmed spans with every undecided window that is not unique."""

    def merge_block_spans(
        confirmed: pa.ListScalar,
        undecided: pa.ListScalar,
        unique_windows: pa.ListScalar,
    ) -> tuple:
        (undecided_starts, _), (unique_starts, _) = expand_ranges(
            *_unpack_struct_list(undecided)[:2]
        ), expand_ranges(*_unpack_struct_list(unique_windows))
        repeated_starts, (start, end) = np.setdiff1d(
            undecided_starts, unique_starts, assume_unique=True
        ), _unpack_struct_list(confirmed)
        return merge_spans(
            np.append(start, repeated_starts),
            np.append(end, repeated_starts + window_size),
        )

    @F.arrow_udf(_SPANS)
    def merge_batch_spans(
        confirmed: pa.Array, undecided: pa.Array, unique_windows: pa.Array
    ) -> pa.Array:
        return _pack_struct_lists(
            list(map(merge_block_spans, confirmed, undecided, unique_windows)),
            "start",
            "end",
        )

    return merge_batch_spans.asNondeterministic()(
        "sure", "undecided", F.coalesce("singles", F.array())
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    removed = [merge_spans(*_unpack_struct_list(spans)) for spans in found]
    kept_bytes = []
    for data, (starts, ends) in zip(texts.to_pylist(), removed):
        kept_bytes.append(
            b"".join(
                data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
            )
        )
    return to_struct_array(
        removed=_pack_struct_lists(removed, "start", "end"),
        kept_bytes=pa.array(kept_bytes, pa.binary()),
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, depth: int = 27
) -> DataFrame:
    """Add each text's ``removed`` byte spans, merged and sorted, and the remaining ``kept_bytes``.

    A byte is removed if it is in a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position, in
    the same text or another. All occurrences are removed, so no tie-breaking is needed and duplicate rows lose their
    entire text if it is at least that long. Shorter texts are unchanged, and null is treated as empty. A span
    boundary can fall inside a multi-byte character. Input columns pass through unless they share a name with an
    output column.

    ``depth`` is the number of leading phrases used to sort suffixes. It only shifts work between steps 2 and 3 in
    the module docstring.
    """
    parser = PhraseParser(min_bytes)
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    key = row_key(docs.select("doc_id", "text"))
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    blocks = _split_into_blocks(docs.select(key, text_bytes.alias("bytes")), min_bytes)

    parsed = blocks.select(
        "block",
        F.monotonically_increasing_id().alias("row"),
        _parse_phrases(parser).alias("parse"),
    )
    parsed_blocks = scratch.keep(parsed.select("block", "row", "parse.*"))
    matched_runs = _match_runs(parsed_blocks, parser, depth, scratch)
    matched_blocks = (
        prefilter_for_join(parsed_blocks, matched_runs, "row")
        .join(matched_runs, "row")
        .withColumn("found", _resolve_spans(parser, depth))
    )
    resolved = scratch.keep_only(
        matched_blocks.select("block", "row", "found.*").dropDuplicates(["block"])
    )

    unique_windows = find_unique_windows(
        _extract_snippets(blocks, resolved, min_bytes, scratch), min_bytes
    )
    unique_by_row = unique_windows.groupBy("row").agg(
        F.collect_list(F.struct("start", "end")).alias("singles")
    )
    undecided = F.filter("candidates", lambda candidate: candidate["undecided"]).alias(
        "undecided"
    )
    checked = resolved.select("block", "row", "sure", undecided).join(
        unique_by_row, "row", "left"
    )
    block_spans = checked.select(
        "block.*", _spans_to_remove(min_bytes).alias("spans")
    ).select("*", F.inline("spans"))
    absolute_span = F.struct(
        *((F.col(bound) + F.col("offset")).alias(bound) for bound in ("start", "end"))
    )
    spans = scratch.keep_only(
        block_spans.groupBy(ROW_KEY).agg(F.collect_list(absolute_span).alias("spans"))
    )

    temp_col = unused_column_name(docs, "repeats")
    span_lookup = broadcast_if_small(spans.select(F.struct("*").alias(temp_col)))
    joined = docs.join(span_lookup, key == F.col(temp_col)[ROW_KEY], "left")
    removed = F.coalesce(F.col(temp_col)["spans"], F.array())
    return with_struct_fields(
        joined,
        apply_text_kernel(
            _remove_spans, f"removed {_SPANS}, kept_bytes binary", text_bytes, removed
        ),
    ).drop(temp_col)
