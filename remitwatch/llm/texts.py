"""Batches of texts as NumPy arrays, for the work inside a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working arrays take up to about fifty times the text that they describe.
CHUNK_BYTES = 1 << 20


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")
DIGIT = byte_lookup_table(b"0123456789")
LETTER_OR_NOT_ASCII = np.array(
    [value > 127 or chr(value).isalpha() for value in range(256)]
)
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Consecutive groups of whole texts of at most `CHUNK_BYTES`; a longer text comes alone."""
    _, bounds = utf8_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + CHUNK_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *others: Column | str
) -> Column:
    """A column that ``kernel`` computes from `chunks` of a text column without nulls, and of any others."""

    @F.arrow_udf(result_type)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[part] for column in columns))
                for part in iter_chunks(columns[0])
            ]
        )

    # Otherwise a filter on the result would be pushed below it and compute it a second time.
    return apply.asNondeterministic()(text, *others)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each item, the number of the stretch that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every number in some ranges, and which range it is in."""
    bounds = sizes_to_bounds(ends - starts)
    owner = bounds_to_segment_ids(bounds)
    return np.arange(len(owner)) + (starts - bounds[:-1])[owner], owner


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The total of each stretch of ``values``, which is 0 for an empty one."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.diff(bounds) > 0
    totals[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=totals.dtype)
    return totals


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Numbers that are equal exactly where ``values`` are, and count up from 0 in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit words under which related inputs look unrelated."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def only_letters_and_digits(texts: pa.Array) -> pa.Array:
    """With a space for each character beyond ASCII that is no letter, mark or digit, so that bytes can tell words."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")


def word_starts(inside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which bytes open a word, given which lie inside one. No word runs from one text into the next."""
    continues = np.concatenate([[False], inside])
    continues[bounds] = False
    return inside & ~continues[:-1]


@dataclass(frozen=True)
class Words:
    """The words of some texts. Those of text ``i`` are ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> "Words":
        data, bounds = utf8_bytes(texts)
        inside = word_bytes.take(data)
        opens = word_starts(inside, bounds)
        letters = data[inside]
        offsets = np.append(np.flatnonzero(opens[inside]), len(letters))
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters)
        )
        encoded = words.dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            ids, encoded.dictionary, np.searchsorted(np.flatnonzero(opens), bounds)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every run of ``width`` lower-cased words, and each text's bounds in them.

        A shorter text has one shingle of all its words, or none if it has no word.
        """
        lowered = (
            pc.utf8_lower(self.vocabulary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowered), np.uint64, len(lowered)
        )[self.ids]
        sizes = np.diff(self.bounds)
        left = np.repeat(self.bounds[1:], sizes) - np.arange(len(hashes))
        combined = hashes
        for step in range(1, width):
            combined = splitmix64_mix(combined) + np.roll(hashes, -step) * (left > step)
        spans = np.minimum(sizes, width)
        return combined[left >= np.repeat(spans, sizes)], sizes_to_bounds(
            sizes - spans + (sizes > 0)
        )


def word_count(text: Column) -> Column:
    """The number of stretches between ASCII white space."""

    def count(texts: pa.Array) -> pa.Array:
        data, bounds = utf8_bytes(texts)
        return pa.array(segment_sums(word_starts(NOT_SPACE.take(data), bounds), bounds))

    return apply_text_kernel(count, "bigint", text)
