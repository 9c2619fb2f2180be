"""Content-defined chunking: split bytes into phrases at boundaries that depend only on nearby bytes.

In each sliding group of positions, the one whose next eight bytes have the minimum hash starts a phrase (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). A *window* is a substring of the minimum repeat length. Identical windows
are split the same way between their first and last selected boundary. The complete phrases in between, always two
or more, are the window's *core*.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from remitwatch.llm.texts import CHUNK_BYTES

_GRAM_BYTES = 8
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(0xFFFFFFFF)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a non-negative 63-bit hash of each span."""
    spans = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts)) >> 1
    ).view(np.int64)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the resulting starts and ends."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


@dataclass(frozen=True)
class PhraseParser:
    window: int

    def __post_init__(self) -> None:
        if self.window < 2 * _GRAM_BYTES:
            raise ValueError(f"Repeats must have at least {2 * _GRAM_BYTES} bytes")

    @property
    def choices(self) -> int:
        """Number of positions in each winnowing group. Phrases average half this length."""
        return (self.window - _GRAM_BYTES) // 3

    @property
    def last_choice(self) -> int:
        """Start offset of the last winnowing group that fits entirely within a window."""
        return self.window - _GRAM_BYTES - self.choices + 1

    @property
    def least_core(self) -> int:
        return self.last_choice - self.choices + 1

    def parse(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return phrase hashes, phrase boundaries, and the bounds of the windows whose core starts at each phrase."""
        cuts, chosen_from, previous = [[0]], [[0]], -1
        overlap = self.choices + _GRAM_BYTES - 2
        for start in range(0, len(data) - overlap, CHUNK_BYTES):
            minimizers = start + self._choose(
                data[start : start + CHUNK_BYTES + overlap]
            )
            changes = np.flatnonzero(np.diff(minimizers, prepend=previous) != 0)
            cuts.append(minimizers[changes])
            chosen_from.append(start + changes)
            previous = minimizers[-1]
        cuts, chosen_from = (
            np.concatenate([*bounds, [len(data)]]) for bounds in (cuts, chosen_from)
        )
        return hash_spans(data, cuts[:-1], cuts[1:]), cuts, chosen_from

    def _choose(self, data: bytes) -> np.ndarray:
        """Return each group's leftmost minimum-hash position, using sliding minima of doubling width."""
        grams = np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=(1,))
        minima = (grams * _ODD_MULTIPLIER & ~_LOW_HALF) | np.arange(
            len(grams), dtype=np.uint64
        )
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return (minima & _LOW_HALF).view(np.int64)

    def candidates(
        self, cuts: np.ndarray, chosen_from: np.ndarray, match_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each phrase that starts a repeated core, with the half-open range of windows that have such a core.

        ``match_lengths`` is an upper bound on the length, in phrases, of the repeat starting at each phrase.
        """
        phrase_idx = np.arange(len(match_lengths))
        past_match_idx = phrase_idx + match_lengths + 1
        match_limit = np.append(chosen_from[:-1] - self.last_choice, cuts[-1])[
            np.minimum(past_match_idx, len(match_lengths))
        ]
        stop = np.minimum(
            np.minimum(chosen_from[1:], match_limit), cuts[-1] - self.window + 1
        )
        has_windows = chosen_from[:-1] < stop
        return phrase_idx[has_windows], chosen_from[:-1][has_windows], stop[has_windows]
