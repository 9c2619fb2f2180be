"""BagMinHash signatures of multisets (Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", 2018).

Each element has a unit-rate Poisson process for each weight level 0, 1, 2, ..., seeded only by the element.
Each point maps to a signature slot, and a slot keeps the earliest point from any level below its element's
weight. Two bags match in a slot if and only if the earliest point of their union belongs to both, so the
collision probability equals their weighted Jaccard similarity.

Levels are not simulated individually. They are grouped into ranges [0, 1), [1, 2), [2, 4), [4, 8), ...,
each a single process whose points are assigned to a level using random bits. The cost per element is therefore
logarithmic in its weight, and a process stops early once its time passes the maximum in its bag's signature.
"""

from dataclasses import dataclass

import numpy as np

from remitwatch.llm.texts import sizes_to_bounds, bounds_to_segment_ids, splitmix64_mix

# The increment of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# When few processes remain, each draws several points per pass, so short texts do not need one pass per point.
_POINTS_PER_PASS = 20_000


@dataclass(frozen=True)
class Bags:
    """Multisets of 64-bit hashes. Bag ``i`` is the sorted slice ``items[bounds[i]:bounds[i + 1]]``."""

    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, items: np.ndarray, bounds: np.ndarray) -> "Bags":
        return cls(
            np.concatenate([np.sort(bag) for bag in np.split(items, bounds[1:-1])]),
            bounds,
        )

    def _element_bounds(self) -> np.ndarray:
        """Return the bounds of each run of equal items within a bag."""
        is_boundary = np.ones(len(self.items) + 1, bool)
        is_boundary[1:-1] = self.items[1:] != self.items[:-1]
        is_boundary[self.bounds] = True
        return np.flatnonzero(is_boundary)

    def occurrences(self) -> np.ndarray:
        """Return a distinct hash per occurrence of an item, so that set overlap equals multiset overlap."""
        bounds = self._element_bounds()
        occurrence_index = (
            np.arange(len(self.items)) - bounds[bounds_to_segment_ids(bounds)]
        )
        return self.items + occurrence_index.astype(np.uint64) * _SPLITMIX_GAMMA

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return one row per bag with the earliest arrival time in each slot, or infinity for an empty bag."""
        element_bounds = self._element_bounds()
        weights = np.diff(element_bounds)
        process_bounds = sizes_to_bounds(np.frexp(weights - 1)[1] + 1)
        element_ids = bounds_to_segment_ids(process_bounds)
        range_index = np.arange(len(element_ids)) - process_bounds[element_ids]
        range_start = (1 << range_index) >> 1
        range_width = np.maximum(range_start, 1)
        levels_in_use = weights[element_ids] - range_start
        rng_state = splitmix64_mix(
            self.items[element_bounds[element_ids]] + range_index.astype(np.uint64)
        )
        bag_ids = bounds_to_segment_ids(self.bounds)[element_bounds[element_ids]]
        last_time = np.zeros(len(element_ids))

        min_times = np.full((len(self.bounds) - 1, num_slots), np.inf)
        while len(rng_state):
            num_draws = int(np.clip(_POINTS_PER_PASS // len(rng_state), 1, num_slots))
            draw_states = (
                rng_state
                + np.arange(1, num_draws + 1, dtype=np.uint64)[:, None]
                * _SPLITMIX_GAMMA
            )
            random_bits = splitmix64_mix(draw_states)
            times = np.log(((random_bits >> 24) + 0.5) / (1 << 40)) / -range_width
            times[0] += last_time
            times = times.cumsum(axis=0) if num_draws > 1 else times
            slot_index = bag_ids * num_slots + (
                (random_bits.view(np.int64) & 0xFFFFFF) * num_slots >> 24
            )
            is_below_weight = (
                splitmix64_mix(random_bits).view(np.int64) & (range_width - 1)
            ) < levels_in_use
            np.minimum.at(
                min_times.ravel(),
                slot_index.ravel(),
                np.where(is_below_weight, times, np.inf).ravel(),
            )

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
            rng_state = draw_states[-1][active]
            last_time = times[-1][active]
            bag_ids = bag_ids[active]
            range_width = range_width[active]
            levels_in_use = levels_in_use[active]
        return min_times


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Times are rounded because the last bit of a logarithm varies by machine."""
    band_values = (
        signatures.astype(np.float32)
        .view(np.uint32)
        .reshape(len(signatures), num_bands, -1)
    )
    keys = np.tile(
        np.arange(1, num_bands + 1, dtype=np.uint64) * _SPLITMIX_GAMMA,
        (len(signatures), 1),
    )
    for row in range(band_values.shape[2]):
        keys = splitmix64_mix(keys + band_values[:, :, row])
    return keys.view(np.int64)
