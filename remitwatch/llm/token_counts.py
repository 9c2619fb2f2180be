"""Token counts per section or field, computed by tokenizing each document once.

Tokenizing sections separately would produce different tokens from those a model sees. Instead, the character
spans of the document's tokens are joined to its section spans. Both lists are sorted and belong to the same row,
so the interval join is a merge within the task and tokens are never shuffled.
"""

from collections.abc import Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.rows import sanitized_text, with_struct_fields
from remitwatch.llm.texts import (
    sizes_to_bounds,
    to_list_array,
    apply_text_kernel,
    expand_ranges,
    to_struct_array,
)
from remitwatch.llm.tokens import Encoder
from remitwatch.storage import quoted

# Matches after each run of line breaks, except at the end of the text.
PARAGRAPHS = r"(?<=\n)(?!\n|\z)"

_SECTION_SCHEMA = "start bigint, end bigint, n_tokens bigint, n_crossing bigint"
_COUNTS_SCHEMA = f"n_tokens bigint, n_crossing bigint, n_between bigint, sections array<struct<{_SECTION_SCHEMA}>>"


class BoundaryRule(StrEnum):
    """How to assign a token that overlaps multiple sections. Ties in overlap go to the earliest section."""

    FIRST = "first"
    LAST = "last"
    LARGEST_OVERLAP = "largest_overlap"


def assign_tokens_to_sections(
    token_spans: tuple[np.ndarray, np.ndarray],
    section_spans: tuple[np.ndarray, np.ndarray],
    rule: BoundaryRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of tokens assigned to each section and how many of them cross its boundaries.

    Both span arguments are (starts, ends) in ascending order. Sections must not overlap.
    """
    (token_starts, token_ends), (section_starts, section_ends) = (
        token_spans,
        section_spans,
    )
    first_token = np.searchsorted(token_ends, section_starts, "right")
    match_counts = np.where(
        section_ends > section_starts,
        np.maximum(np.searchsorted(token_starts, section_ends) - first_token, 0),
        0,
    )
    token_idx, section_idx = expand_ranges(first_token, first_token + match_counts)
    match_starts = token_starts[token_idx]
    match_ends = token_ends[token_idx]
    overlap = np.minimum(match_ends, section_ends[section_idx]) - np.maximum(
        match_starts, section_starts[section_idx]
    )

    is_partial = overlap < match_ends - match_starts
    section_idx = section_idx[is_partial]
    token_idx = token_idx[is_partial]
    overlap = overlap[is_partial]
    sort_keys = {
        BoundaryRule.FIRST: section_idx,
        BoundaryRule.LAST: -section_idx,
        BoundaryRule.LARGEST_OVERLAP: -overlap,
    }
    order = np.lexsort((sort_keys[rule], token_idx))
    crossing_counts = np.bincount(
        section_idx[order[np.diff(token_idx[order], prepend=-1) > 0]],
        minlength=len(section_starts),
    )
    return (
        match_counts
        - np.bincount(section_idx, minlength=len(section_starts))
        + crossing_counts,
        crossing_counts,
    )


def _token_counts(
    parts: Column, separator: str, encoder: Encoder, rule: BoundaryRule
) -> Column:
    """Return a struct of token counts for the text formed by joining ``parts`` with ``separator``."""
    rule = BoundaryRule(rule)

    def count_tokens(texts: pa.Array, part_lengths: pa.Array) -> pa.Array:
        bounds = sizes_to_bounds(pc.list_value_length(part_lengths).to_numpy())
        totals, sections = [], []
        for text, lengths in zip(
            texts.to_pylist(), np.split(part_lengths.flatten().to_numpy(), bounds[1:-1])
        ):
            starts = sizes_to_bounds(lengths + len(separator))[:-1]
            token_spans = encoder.spans(text)
            assigned_counts, crossing_counts = assign_tokens_to_sections(
                token_spans, (starts, starts + lengths), rule
            )
            sections.append(
                (starts, starts + lengths, assigned_counts, crossing_counts)
            )
            totals.append(
                (
                    len(token_spans[0]),
                    crossing_counts.sum(),
                    len(token_spans[0]) - assigned_counts.sum(),
                )
            )
        start, end, assigned_counts, crossing_counts = map(
            np.concatenate, zip(*sections)
        )
        section_lists = to_list_array(
            to_struct_array(
                start=start,
                end=end,
                n_tokens=assigned_counts,
                n_crossing=crossing_counts,
            ),
            bounds,
        )
        n_tokens, n_crossing, n_between = map(np.array, zip(*totals))
        return to_struct_array(
            n_tokens=n_tokens,
            n_crossing=n_crossing,
            n_between=n_between,
            sections=section_lists,
        )

    return apply_text_kernel(
        count_tokens,
        _COUNTS_SCHEMA,
        F.array_join(parts, separator),
        F.transform(parts, lambda part: F.length(part)),
    )


def count_section_tokens(
    docs: DataFrame,
    encoder: Encoder,
    boundary: str = PARAGRAPHS,
    rule: BoundaryRule = BoundaryRule.LARGEST_OVERLAP,
) -> DataFrame:
    """Add ``n_tokens``, ``n_crossing`` and a ``sections`` array that breaks both counts down by section.

    A section starts wherever the zero-width Java regex ``boundary`` matches. By default, sections are paragraphs
    including their line breaks. Each has ``start`` and ``end`` offsets in code points, and section token counts
    sum to the document total. A *crossing* token spans multiple sections and is assigned to one by ``rule``.

    A null or empty text has one empty section. Rows are processed independently. Existing columns are preserved
    unless they share a name with an output column.
    """
    counts = _token_counts(F.split(sanitized_text(), boundary), "", encoder, rule)
    return with_struct_fields(docs, counts, ["n_tokens", "n_crossing", "sections"])


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    encoder: Encoder,
    separator: str = "\n",
    rule: BoundaryRule = BoundaryRule.LARGEST_OVERLAP,
) -> DataFrame:
    """Count tokens in the concatenated ``fields`` like `count_section_tokens`, with one section per field.

    Nulls are treated as empty strings. Also adds ``n_between``, the number of tokens entirely within a ``separator``.
    """
    parts = (
        F.make_valid_utf8(F.coalesce(F.col(quoted(name)).cast("string"), F.lit("")))
        for name in fields
    )
    return with_struct_fields(
        df, _token_counts(F.array(*parts), separator, encoder, rule)
    )
