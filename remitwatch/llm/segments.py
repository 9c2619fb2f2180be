"""Maximal-scoring segments of a score sequence and their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` of all maximal-scoring segments in linear time.

    These are the best segment and, recursively, the best on either side of it. ``positive_steps`` holds the index
    of each positive score, with the running total before and after it (Ruzzo and Tompa, "A linear time algorithm
    for finding all maximal scoring subsequences", 1999).
    """
    # Each entry links to the nearest earlier one with a lower starting total, so no search visits an entry twice.
    stack: list[tuple[int, int, float, float, int]] = []
    for index, low, high in positive_steps:
        start, lower_idx = index, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= low:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= high:
                break
            merge_idx = lower_idx
            start, _, low, _, lower_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start, index + 1, low, high, lower_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def find_score_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    prefix_sums = np.append(0, np.cumsum(scores))
    positive_idx = np.flatnonzero(scores > 0)
    return maximal_segments(
        zip(
            positive_idx.tolist(),
            prefix_sums[positive_idx].tolist(),
            prefix_sums[positive_idx + 1].tolist(),
        )
    )


@dataclass(frozen=True)
class ExtremeValues:
    """Null model: in ``n`` background scores, ``rate * n * exp(-decay * s)`` segments are expected to reach ``s``.

    The maximum segment score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    decay: float
    log_rate: float

    @classmethod
    def fit(
        cls,
        scores: np.ndarray,
        length: int,
        single_score: float,
        prior_segments: float = 10.0,
    ) -> "ExtremeValues":
        """Fit to the upper half of the segment scores found in ``length`` background scores.

        The decay is shrunk towards 1, its value for true log-odds, with a pseudocount of ``prior_segments``. With no
        segments, the data only shows how rare the shortest segment is, which scores at most ``single_score``.
        """
        threshold = float(np.median(scores)) if len(scores) else single_score
        excess = scores[scores >= threshold] - threshold
        scale = np.median(excess) / np.log(2) if len(excess) else 1.0
        decay = (len(excess) + prior_segments) / (len(excess) * scale + prior_segments)
        return cls(
            float(decay),
            float(np.log((len(excess) + 0.5) / (length + 1)) + decay * threshold),
        )

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each segment score in a background sequence of the given length."""
        log_expected = self.log_rate + np.log(lengths) - self.decay * scores
        clipped = np.clip(log_expected, -30, 30)
        return np.maximum(clipped - log_expected, 0) - np.log(
            -np.expm1(-np.exp(clipped))
        )
