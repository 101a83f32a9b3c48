"""BagMinHash (Ertl, KDD 2018): signature components collide with probability equal to the weighted Jaccard similarity.

Weights are integer levels. Every element has a rate-1 Poisson process on each level up to its weight, seeded only by
the element, and each point is assigned to one signature component. Each component keeps its earliest point.

The processes are hierarchical. The level intervals (0, 1], (1, 2], (2, 4], (4, 8] and so on each run as one process
with their combined rate. A point is mapped to a single level using one random bit per halving, and is accepted only
if the weight reaches that level. A weight of w therefore needs log w processes, and each terminates once it can no
longer improve any component.
"""

from dataclasses import dataclass

import numpy as np

from starsmelt.llm.arrays import (
    GOLDEN_RATIO_64,
    RollingHasher,
    Texts,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from starsmelt.llm.words import split_words

# Pack the row index and shingle hash into one integer, which sorts several times faster than two separate keys.
_ROW_BITS = np.uint64(12)
_HASH_BITS = np.uint64(64) - _ROW_BITS

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)
_NO_POINT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Bags:
    """Multisets stored as flat arrays: bag ``rows[i]`` contains ``elements[i]`` with multiplicity ``weights[i]``."""

    rows: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def tokens(self) -> np.ndarray:
        """Return one hash per element occurrence, in bag order. The hash sets have the same overlap as the bags."""
        return mix64(
            np.repeat(self.elements, self.weights)
            + concat_ranges(0, self.weights).astype(np.uint64) * GOLDEN_RATIO_64
        )

    def digests(self) -> Texts:
        """Return a 16-byte digest for each bag. Equal bags have equal digests."""
        tokens = self.tokens()
        prefix_sums = np.zeros((len(tokens) + 1, 2), dtype=np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(tokens), np.cumsum(
            mix64(tokens)
        )
        bag_sums = np.diff(prefix_sums[sizes_to_offsets(self.sizes)], axis=0)
        return Texts(
            bag_sums.ravel().view(np.uint8), 16 * np.arange(len(self.sizes) + 1)
        )


def build_shingle_bags(texts: Texts, shingle_words: int) -> Bags:
    """Count the word shingles in each text. A text under ``shingle_words`` words is one shingle, if it has any words."""
    if len(texts) > 1 << int(_ROW_BITS):
        raise ValueError("Too many texts for one chunk.")
    words = split_words(texts)
    sizes = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    rows = sizes_to_segment_ids(sizes)
    starts = concat_ranges(words.offsets[:-1], sizes)
    hashes = RollingHasher(words.hashes)(
        starts, np.minimum(starts + shingle_words, words.offsets[rows + 1])
    )
    packed = np.sort(rows.astype(np.uint64) << _HASH_BITS | hashes >> _ROW_BITS)
    run_starts = find_run_starts(packed)
    return Bags(
        rows[run_starts],
        packed[run_starts] << _ROW_BITS,
        np.diff(run_starts, append=len(packed)),
        sizes,
    )


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Return the 32-bit label of the earliest point for each bag and signature component."""
    interval_counts = np.frexp(bags.weights - 1)[1].astype(np.int64) + 1
    element_idx = sizes_to_segment_ids(interval_counts)
    intervals = concat_ranges(0, interval_counts).astype(np.uint64)
    rows = bags.rows[element_idx]
    rng_states = mix64(bags.elements[element_idx] + intervals)
    lower_bounds = np.uint64(1) << intervals >> np.uint64(1)
    rates = np.maximum(lower_bounds, np.uint64(1))
    residual_weights = bags.weights[element_idx].astype(np.uint64) - lower_bounds
    last_times = np.zeros(len(rows), dtype=np.float32)

    # Pack each point as its time bits followed by its label, so the earliest point has the smallest value.
    min_points = np.full((len(bags.sizes), num_components), _NO_POINT)
    num_draws = 1
    while len(rows):
        counters = (
            rng_states
            + np.arange(1, num_draws + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        )
        point_hashes = mix64(counters)
        slot_hashes = mix64(point_hashes)
        wait_times = (
            np.abs(np.log1p((point_hashes >> _HALF_BITS) * -(2.0**-32))) / rates
        )
        times = last_times + np.cumsum(wait_times, axis=0, dtype=np.float32)
        points = (
            times.view(np.uint32).astype(np.uint64) << _HALF_BITS
            | point_hashes & _LOW_HALF_MASK
        )
        slots = rows * num_components + (
            (slot_hashes >> _HALF_BITS) * np.uint64(num_components) >> _HALF_BITS
        ).astype(np.int64)
        is_accepted = slot_hashes & (rates - np.uint64(1)) < residual_weights
        np.minimum.at(
            min_points.ravel(),
            slots.ravel(),
            np.where(is_accepted, points, _NO_POINT).ravel(),
        )

        active = np.flatnonzero(
            points[-1] <= (min_points.max(axis=1) | _LOW_HALF_MASK)[rows]
        )
        rows = rows[active]
        rates = rates[active]
        residual_weights = residual_weights[active]
        rng_states = counters[-1, active]
        last_times = times[-1, active]
        num_draws = num_draws + 1
    return min_points & _LOW_HALF_MASK


def compute_band_hashes(bags: Bags, num_bands: int, band_size: int) -> np.ndarray:
    """Return an LSH hash for each bag and band, combining the band index with its ``band_size`` components."""
    num_components = num_bands * band_size
    component_hashes = mix64(
        compute_signatures(bags, num_components)
        + np.arange(num_components, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return component_hashes.reshape(-1, num_bands, band_size).sum(axis=2).view(np.int64)
