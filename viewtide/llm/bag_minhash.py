"""Word shingle multisets (bags), BagMinHash signatures (Ertl, KDD 2018) and exact intersection sizes."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from viewtide.llm.batches import (
    lengths_to_offsets,
    ragged_arange,
    to_python_list,
    mix64,
    split_words,
)

# SplitMix64 state increment. The generator's outputs are the mixed multiples of this constant.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_POINTS_PER_BATCH = 16_384
_CELLS_PER_BATCH = 1 << 22


class Bags(NamedTuple):
    """Multisets in CSR layout: bag ``i`` is the sorted ``elements[offsets[i]:offsets[i + 1]]`` and their ``weights``."""

    offsets: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the bag index of each element."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.diff(lengths_to_offsets(self.weights)[self.offsets])


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Count the 64-bit word shingle hashes of each text. Texts under ``shingle_size`` words yield one shingle."""
    text_ids, codes, vocabulary = split_words(texts)
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, to_python_list(vocabulary.cast(pa.large_binary()))),
        np.uint64,
    )
    lengths = np.bincount(text_ids, minlength=len(texts))
    padding = np.maximum(shingle_size - lengths, 0)
    word_hashes = np.insert(
        vocab_hashes[codes], np.repeat(np.cumsum(lengths), padding), 0
    )
    shingles = word_hashes[: len(word_hashes) - shingle_size + 1]
    for i in range(1, shingle_size):
        shingles = shingles * _SPLITMIX_INCREMENT + word_hashes[i : i + len(shingles)]

    bounds = lengths_to_offsets(lengths + padding).tolist()
    shingles = np.concatenate(
        [
            np.sort(shingles[start : stop - shingle_size + 1])
            for start, stop in zip(bounds, bounds[1:])
        ]
    )
    offsets = lengths_to_offsets(lengths + padding - shingle_size + 1)
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Bags(
        np.searchsorted(run_starts, offsets),
        shingles[run_starts[:-1]],
        np.diff(run_starts),
    )


def compute_signatures(bags: Bags, signature_size: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``signature_size`` components for each bag.

    Two signatures match in each component with probability equal to the bags' weighted Jaccard similarity.

    Weights are integers, so they serve directly as discrete levels. Each (element, level) pair has an independent
    Poisson process of rate 1, seeded only by that pair, and each of its points is assigned to a random component.
    A component's value is the minimum arrival time over the levels covered by the bag's weights.

    Points are only sampled up to a time limit, chosen so that every component is filled with high probability. Bags
    with an empty component are retried with double the limit, so the limit never affects the result.
    """
    bag_ids = bags.owners()
    total_weights = bags.totals()
    signatures = np.full((len(total_weights), signature_size), np.inf)
    time_limits = signature_size * (np.log(signature_size) + 3) / total_weights
    pending = np.arange(len(bag_ids))
    while len(pending):
        element_idx, states, times = _traverse_levels(
            bags.elements[pending], bags.weights[pending], time_limits[bag_ids[pending]]
        )
        _draw_points(
            signatures, bag_ids[pending[element_idx]], states, times, time_limits
        )
        pending = np.flatnonzero(np.isinf(signatures).any(1)[bag_ids])
        time_limits = 2 * time_limits
    return signatures


def compute_intersection_sizes(
    bags: Bags, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the bags selected by the two masks. Not valid for self-pairs."""
    bag_ids = np.repeat(bags.owners(), bags.weights)
    # Numbering the occurrences of an element turns the bags into sets with the same intersection sizes.
    codes, uniques = pd.factorize(
        np.repeat(bags.elements, bags.weights)
        + ragged_arange(bags.weights).astype(np.uint64)
    )
    is_shared = np.bincount(codes) > 1
    for mask in left_mask, right_mask:
        is_shared &= np.bincount(codes[mask[bag_ids]], minlength=len(uniques)) > 0
    bag_ids = bag_ids[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    sizes = np.zeros((left_mask.sum(), right_mask.sum()))
    n_columns = is_shared.sum()
    batch_size = max(_CELLS_PER_BATCH // len(left_mask), 1)
    for start in range(0, n_columns, batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros(
            (len(left_mask), min(n_columns - start, batch_size)), np.float32
        )
        incidence[bag_ids[in_batch], columns[in_batch] - start] = 1
        sizes += incidence[left_mask] @ incidence[right_mask].T
    return sizes


def _traverse_levels(
    elements: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, RNG state and first arrival time of each level with a point before the time limit.

    Levels form a binary tree, traversed from the ranges (0, 1], (1, 2], (2, 4] and so on. A single process covers a
    whole range and is only split if its first point is before the limit. A random bit assigns that point to one half,
    and the other half starts a new process from that time. The cost per point is thus logarithmic in the weight.
    """

    def init_processes(
        element_idx: np.ndarray,
        lows: np.ndarray,
        widths: np.ndarray,
        start_times: np.ndarray | float,
    ) -> tuple:
        states = mix64(
            elements[element_idx]
            ^ (2 * lows + widths).astype(np.uint64) * _SPLITMIX_INCREMENT
        )
        return (
            element_idx,
            lows,
            widths,
            states,
            start_times + _to_exponential(states) / widths,
        )

    n_ranges = np.frexp(weights - 1)[1] + 1
    lows = (1 << ragged_arange(n_ranges)) >> 1
    processes = init_processes(
        np.repeat(np.arange(len(elements)), n_ranges), lows, np.maximum(lows, 1), 0.0
    )
    leaves = []
    while len(processes[0]):
        element_idx, lows, widths, states, times = processes
        is_active = (times < time_limits[element_idx]) & (lows < weights[element_idx])
        leaf_idx, split_idx = np.flatnonzero(is_active & (widths == 1)), np.flatnonzero(
            is_active & (widths > 1)
        )
        leaves.append((element_idx[leaf_idx], states[leaf_idx], times[leaf_idx]))
        element_idx, lows, widths, states, times = (
            field[split_idx] for field in processes
        )
        widths, states = widths // 2, states + _SPLITMIX_INCREMENT
        in_upper_half = (mix64(states) >> 63).astype(np.int64)
        selected_child = (
            element_idx,
            lows + in_upper_half * widths,
            widths,
            states,
            times,
        )
        sibling = init_processes(
            element_idx, lows + (1 - in_upper_half) * widths, widths, times
        )
        processes = [np.concatenate(halves) for halves in zip(selected_child, sibling)]
    return [np.concatenate(field) for field in zip(*leaves)]


def _draw_points(
    signatures: np.ndarray,
    bag_ids: np.ndarray,
    states: np.ndarray,
    times: np.ndarray,
    time_limits: np.ndarray,
) -> None:
    """Sample each leaf level's points up to the time limit and update the minima in ``signatures`` in place.

    When few levels are active, each samples several points per iteration.
    """
    signature_size = signatures.shape[1]
    while len(bag_ids):
        n_draws = min(max(_POINTS_PER_BATCH // len(bag_ids), 1), 64)
        states = (
            states
            + np.arange(1, n_draws + 1, dtype=np.uint64)[:, None] * _SPLITMIX_INCREMENT
        )
        random_bits = mix64(states)
        components = (((random_bits & 0xFFFFFF) * signature_size) >> 24).astype(
            np.int64
        )
        wait_times = _to_exponential(random_bits)
        points = (
            np.stack([times, times + wait_times[0]])
            if n_draws == 1
            else np.cumsum([times, *wait_times], 0)
        )
        within_limit = points < time_limits[bag_ids]
        flat_idx = (bag_ids * signature_size + components).ravel()
        np.minimum.at(
            signatures.ravel(),
            flat_idx,
            np.where(within_limit[:-1], points[:-1], np.inf).ravel(),
        )
        active_idx = np.flatnonzero(within_limit[-1])
        bag_ids = bag_ids[active_idx]
        states = states[-1][active_idx]
        times = points[-1][active_idx]


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits of random integers to exponential samples with rate 1."""
    return -np.log(((random_bits >> 24).astype(np.float64) + 0.5) * 2.0**-40)
