"""Build suffix arrays and longest common prefix (LCP) arrays by induced sorting in external memory.

Based on Nong, Zhang and Chan (2009) for induced sorting (SA-IS), Fischer (2011) for inducing LCP values,
and Bingmann, Fischer and Osipov (2013) for replacing bucket arrays with priority queues.

A leftmost S-type (LMS) suffix, or *valley*, is smaller than both its neighbours in the text. Given the
sorted LMS suffixes, an ascending scan induces the L-type suffixes (those greater than their successor),
and a descending scan then induces the S-type suffixes. Seeded with unsorted LMS suffixes, the same two
scans sort the LMS substrings. Their ranks form a reduced text of at most half the length, which is
sorted recursively to order the LMS suffixes.

Each scan pops whole blocks of tuples from its queue so that the per-suffix work is vectorised with numpy.
"""

from collections.abc import Iterator
from contextlib import closing

import numpy as np

from viewtide.llm.spill import BucketPriorityQueue, AppendableArray, SpillWorkspace

# Columns of a suffix tuple: first symbol (negated in a descending scan), start position, and LCP with the
# previous suffix in the scan. An LCP of zero means that it has not been computed yet.
KEY, POSITION, COMMON = range(3)
# Sentinel that terminates every string. It sorts before all other symbols and never matches, even itself.
SEPARATOR = 0

_NUM_BANDS = 48
_MIN_BAND_ROWS = 8_192


def iter_suffixes_descending(
    text: np.ndarray, workspace: SpillWorkspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of the strings in ``text`` in descending order, as blocks of ``positions, lcps``.

    ``text`` holds bytes, or integers up to its length, and each string ends with ``SEPARATOR``. ``lcps`` holds
    each suffix's common prefix length with the previous suffix. Equal suffixes are yielded in text order.
    """
    counts = np.zeros(int(text.max(initial=0)) + 1, np.int64)
    for start in range(0, len(text), workspace.block_rows):
        counts += np.bincount(
            text[start : start + workspace.block_rows], minlength=len(counts)
        )
    splitters = np.searchsorted(
        np.cumsum(counts),
        np.arange(0, len(text), _band_rows(len(text), workspace)),
        "right",
    )
    for tuples in _Level(text, splitters, workspace).sort():
        yield tuples[:, POSITION], tuples[:, COMMON]


class _Level:
    """One recursion level of the sort. ``splitters`` are evenly spaced quantiles of the symbols in its text."""

    def __init__(
        self, text: np.ndarray, splitters: np.ndarray, workspace: SpillWorkspace
    ):
        self.text = text
        self.workspace = workspace
        # Each splitter gets its own band (key range), which can be streamed. Every other band fits in one block.
        self.bounds = np.unique(
            np.concatenate([[0, 1, max(len(text), 255) + 1], splitters, splitters + 1])
        )
        self.valleys = self._find_valleys()

    def sort(self) -> Iterator[np.ndarray]:
        """Yield blocks of suffix tuples in descending order, excluding separators."""
        seeds = self._valley_queue(separators_only=True)
        reduced_text, splitters = self._name_valleys()
        if len(splitters):
            for tuples in _Level(reduced_text, splitters, self.workspace).sort():
                seeds.push(self._lift(_reverse_scan_direction(tuples)), in_front=True)
        for tuples, _ in self._both_scans(seeds, measure=True):
            yield tuples

    def _find_valleys(self) -> np.ndarray:
        """Return the LMS positions, where the symbol decreases and the next change, if any, is an increase."""
        text = self.text
        lms_positions = AppendableArray(self.workspace, np.int64)
        run_starts = np.empty(0, np.int64)
        for start in range(0, len(text), self.workspace.block_rows):
            block = text[start : start + self.workspace.block_rows + 1]
            run_starts = np.concatenate(
                [run_starts[-1:], start + 1 + np.flatnonzero(block[1:] != block[:-1])]
            )
            is_decrease = text[run_starts] < text[run_starts - 1]
            lms_positions.append(run_starts[:-1][is_decrease[:-1] & ~is_decrease[1:]])
        lms_positions.append(run_starts[-1:])
        return lms_positions.finish()

    def _valley_queue(self, separators_only: bool) -> BucketPriorityQueue:
        queue = BucketPriorityQueue(self.bounds, self.workspace, 3)
        for start in range(0, len(self.valleys), self.workspace.block_rows):
            positions = self.valleys[start : start + self.workspace.block_rows][::-1]
            if separators_only:
                positions = positions[self.text[positions] == SEPARATOR]
            positions = positions[_stable_argsort(self.text[positions])]
            queue.push(_make_tuples(self.text[positions], positions), in_front=True)
        return queue

    def _name_valleys(self) -> tuple[np.ndarray, np.ndarray]:
        """Rank the LMS substrings and return the reduced text for the next level, along with its splitters."""
        text = self.text
        lms_positions = self.valleys
        workspace = self.workspace
        dtype = np.int32 if len(lms_positions) < 1 << 31 else np.int64
        ranks = workspace.zeros(len(lms_positions), dtype)
        index_lookup = workspace.zeros(len(text) // 2 + 1, dtype)
        for start in range(0, len(lms_positions), workspace.block_rows):
            positions = lms_positions[start : start + workspace.block_rows]
            index_lookup[positions // 2] = start + np.arange(len(positions))

        step = _band_rows(len(lms_positions), workspace)
        splitters = [np.empty(0, np.int64)]
        rank = len(lms_positions) + 1
        n_ranked = 0
        prev_pos = len(text) - 1
        prev_length = 0
        for tuples, is_induced in self._both_scans(
            self._valley_queue(separators_only=False), measure=False
        ):
            positions = tuples[
                is_induced & (text[tuples[:, POSITION] - 1] > -tuples[:, KEY]), POSITION
            ]
            if not len(positions):
                continue
            lms_indices = index_lookup[positions // 2]
            lengths = lms_positions[lms_indices + 1] - positions + 1
            is_equal = lengths == _lag(lengths, prev_length)
            is_equal &= (
                _common_prefix_lengths(
                    text, positions, _lag(positions, prev_pos), lengths * is_equal
                )
                >= lengths
            )
            ranks[lms_indices] = new_ranks = rank - np.cumsum(~is_equal)
            splitters.append(new_ranks[-n_ranked % step :: step].copy())
            rank = new_ranks[-1]
            n_ranked = n_ranked + len(new_ranks)
            prev_pos = positions[-1]
            prev_length = lengths[-1]
        return ranks, np.concatenate(splitters)

    def _lift(self, reduced_tuples: np.ndarray) -> np.ndarray:
        """Map the next level's ascending tuples to LMS tuples, reusing their LCPs to skip known matching prefixes."""
        positions = self.valleys[reduced_tuples[:, POSITION]]
        tuples = _make_tuples(self.text[positions], positions)
        offsets = (
            self.valleys[reduced_tuples[1:, POSITION] + reduced_tuples[1:, COMMON]]
            - positions[1:]
        )
        tuples[1:, COMMON] = offsets + _common_prefix_lengths(
            self.text, positions[1:] + offsets, positions[:-1] + offsets
        )
        return tuples

    def _both_scans(
        self, lms_queue: BucketPriorityQueue, measure: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        l_type_queue = BucketPriorityQueue(1 - self.bounds[::-1], self.workspace, 3)
        for tuples, is_induced in self._scan(lms_queue, 1, measure):
            l_type_queue.push(
                _reverse_scan_direction(tuples.compress(is_induced, 0)), in_front=True
            )
        return self._scan(l_type_queue, -1, measure)

    def _scan(
        self, seeds: BucketPriorityQueue, sign: int, measure: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of ``seeds`` and their induced suffixes in ascending key order, with a mask of induced rows."""
        prev_tuple = np.array([SEPARATOR, len(self.text) - 1, 0])
        with closing(seeds), closing(
            BucketPriorityQueue(seeds.bounds, self.workspace, 3)
        ) as queue:
            for band in range(len(seeds.bounds) - 1):
                for tuples, is_induced, min_key in self._drain(
                    band, queue, seeds, sign
                ):
                    if measure:
                        self._measure_seams(tuples, prev_tuple)
                    source_rows, keys = self._inducing(tuples, sign, min_key)
                    order = _stable_argsort(keys)
                    source_rows, keys = source_rows[order], keys[order]
                    predecessors = _make_tuples(
                        keys, tuples[:, POSITION][source_rows] - 1
                    )
                    if measure:
                        pairs = np.flatnonzero(keys[1:] == keys[:-1])
                        lcps = _range_minima(
                            tuples[:, COMMON],
                            source_rows[pairs] + 1,
                            source_rows[pairs + 1] + 1,
                        )
                        predecessors[pairs + 1, COMMON] = lcps + 1
                    queue.push(predecessors)
                    prev_tuple = tuples[-1]
                    yield tuples, is_induced

    def _drain(
        self,
        band: int,
        queue: BucketPriorityQueue,
        seeds: BucketPriorityQueue,
        sign: int,
    ) -> Iterator[tuple]:
        """Yield a band's sorted tuples, a mask of induced rows, and the minimum key they can still induce."""
        low, high = queue.bounds[band : band + 2]
        if high - low > 1:
            queued_tuples = queue.pop(band)
            seed_tuples = seeds.pop(band)
            if len(queued_tuples) + len(seed_tuples):
                yield *self._settle(queued_tuples, seed_tuples, sign, high), high
            return
        for source, min_key in (queue, low), (seeds, high):
            while len(tuples := source.pop(band, self.workspace.block_rows // 2)):
                yield tuples, np.full(len(tuples), source is queue), min_key

    def _settle(
        self, queued: np.ndarray, seeds: np.ndarray, sign: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a multi-key band, including the few suffixes that it induces within its own key range.

        Within a key, queued tuples come first, then newly induced suffixes in successor order, then seeds.
        """
        frontier = np.concatenate([queued, seeds])
        n_initial = len(frontier)
        min_keys = frontier[:, KEY] + (np.arange(n_initial) >= len(queued))
        frontiers, successors, offset = [frontier], [], 0
        while len(frontier):
            source_rows, keys = self._inducing(frontier, sign, min_keys, high)
            successors.append(offset + source_rows)
            offset += len(frontier)
            frontier = _make_tuples(keys, frontier[source_rows, POSITION] - 1)
            min_keys = keys
            frontiers.append(frontier)

        tuples = np.concatenate(frontiers)
        successors = np.concatenate(successors)
        tiebreakers = np.repeat([0, 2, 1], [len(queued), len(seeds), len(successors)])
        order = _stable_argsort(3 * tuples[:, KEY] + tiebreakers)
        ranks = np.empty_like(order)
        slots = np.flatnonzero(order >= n_initial)
        ranks[order] = np.arange(len(order))
        while True:
            induced_order = n_initial + np.argsort(
                tuples[n_initial:, KEY] * len(order) + ranks[successors]
            )
            if np.array_equal(induced_order, order[slots]):
                return tuples.take(order, 0), tiebreakers[order] < 2
            order[slots], ranks[induced_order] = induced_order, slots

    def _inducing(
        self, tuples: np.ndarray, sign: int, low: np.ndarray | int, high: int = 1 << 62
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows whose predecessor in the text has a key in ``[low, high)``, and those keys."""
        keys = self.text.take(tuples[:, POSITION] - 1) * np.int64(sign)
        source_rows = np.flatnonzero(
            (keys >= low) & (keys < high) & (keys != SEPARATOR)
        )
        return source_rows, keys[source_rows]

    def _measure_seams(self, tuples: np.ndarray, prev_tuple: np.ndarray) -> None:
        """Fill in the LCPs that induction left unset: at block boundaries and between induced tuples and seeds."""
        keys = tuples[:, KEY]
        positions = tuples[:, POSITION]
        boundary_rows = np.flatnonzero(
            (tuples[:, COMMON] == 0) & (keys == _lag(keys, prev_tuple[KEY]))
        )
        prev_positions = np.where(
            boundary_rows > 0, positions[boundary_rows - 1], prev_tuple[POSITION]
        )
        tuples[boundary_rows, COMMON] = _common_prefix_lengths(
            self.text, positions[boundary_rows], prev_positions
        )


def _band_rows(n_symbols: int, workspace: SpillWorkspace) -> int:
    return min(max(n_symbols // _NUM_BANDS, _MIN_BAND_ROWS), workspace.block_rows)


def _make_tuples(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    tuples = np.zeros((len(keys), 3), np.int64)
    tuples[:, KEY], tuples[:, POSITION] = keys, positions
    return tuples


def _reverse_scan_direction(tuples: np.ndarray) -> np.ndarray:
    """Reverse the tuples for a scan in the opposite direction, negating keys and shifting LCPs."""
    reversed_tuples = _make_tuples(-tuples[::-1, KEY], tuples[::-1, POSITION])
    reversed_tuples[1:, COMMON] = tuples[:0:-1, COMMON]
    return reversed_tuples


def _lag(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([[fill_value], values[:-1]])


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort with a plain sort of packed (key, index) values, which is several times faster."""
    index_bits = len(keys).bit_length()
    return np.sort((keys.astype(np.int64) << index_bits) | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over ``values`` using a sparse table. Ranges must be non-empty."""
    levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Return the LCP for each pair of positions. A comparison may stop early once it reaches its ``limits`` entry."""
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left)) if limits is None else np.flatnonzero(limits)
    n_compared = 0
    while len(active_pairs):
        offsets = (
            n_compared
            + np.arange(min(max(2_048 // len(active_pairs), 1), 256))[:, None]
        )
        left_symbols = text.take(left[active_pairs] + offsets, mode="clip")
        matches = (
            left_symbols == text.take(right[active_pairs] + offsets, mode="clip")
        ) & (left_symbols != SEPARATOR)
        n_matched = (
            matches[0]
            if len(offsets) == 1
            else np.logical_and.accumulate(matches).sum(0)
        )
        lengths[active_pairs] = n_compared + n_matched
        active_pairs = active_pairs[n_matched == len(offsets)]
        n_compared = n_compared + len(offsets)
        if limits is not None:
            active_pairs = active_pairs[limits[active_pairs] > n_compared]
    return lengths
