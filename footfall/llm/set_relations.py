"""Exact Jaccard self-join of the sets within one task, using set-relation skipping (Wang et al., 2017).

Inverted lists are split into blocks of equal set size and sorted by position, so a probe skips the rest of a block
at the first entry that fails the position filter. Only a few pivots probe the index: the matches of a set that is
similar to a pivot are derived from the pivot's results, using the few elements in which the two differ.
"""

from collections.abc import Iterator

import numpy as np

from footfall.llm.batches import (
    distinct,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
)


class RankedSets:
    """Non-empty sets stored in one flat array, with elements encoded as frequency ranks and sorted rarest first."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        _, element_ids, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self.universe = len(counts)
        self.sizes = sizes.astype(np.int64)
        self.starts = lengths_to_offsets(sizes)[:-1]
        ranks = np.empty(self.universe, np.int64)
        ranks[np.argsort(counts, kind="stable")] = np.arange(self.universe)
        rank_offsets = np.repeat(np.arange(len(sizes)) * self.universe, sizes)
        self.elements = (
            np.sort(ranks[element_ids] + rank_offsets) - rank_offsets
        ).astype(np.int32)
        self.typical_first = np.argsort(
            -np.add.reduceat(counts[element_ids], self.starts) / sizes, kind="stable"
        )

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.elements[
            self.starts[set_id] : self.starts[set_id] + self.sizes[set_id]
        ]


class BlockIndex:
    """Inverted index over set prefixes, for finding sets with a similarity of at least ``threshold_pct`` percent."""

    def __init__(self, sets: RankedSets, threshold_pct: int):
        self._percent = threshold_pct
        self._stride = int(sets.sizes.max()) + 1
        lengths = self._prefix_length(sets.sizes)
        indices = expand_ranges(sets.starts, lengths)
        set_ids = np.repeat(np.arange(len(lengths)), lengths)
        positions = indices - sets.starts[set_ids]
        block_keys = (
            sets.elements[indices].astype(np.int64) * self._stride + sets.sizes[set_ids]
        )
        order = np.lexsort((positions, block_keys))
        self._owners = set_ids[order]
        self._block_starts = find_run_starts(block_keys[order])
        self._block_elements, self._block_sizes = np.divmod(
            block_keys[order[self._block_starts]], self._stride
        )
        block_ids = np.repeat(
            np.arange(len(self._block_starts)),
            np.diff(self._block_starts, append=len(order)),
        )
        self._entries = block_ids * self._stride + positions[order]

    def candidates(self, probe: np.ndarray) -> np.ndarray:
        """Return the IDs of the sets that pass the prefix, length and position filters for ``probe``."""
        prefix = probe[: self._prefix_length(len(probe))]
        first_blocks = self._block_elements.searchsorted(prefix, "left")
        counts = self._block_elements.searchsorted(prefix, "right") - first_blocks
        blocks = expand_ranges(first_blocks, counts)
        positions = np.repeat(np.arange(len(prefix)), counts)
        sizes = self._block_sizes[blocks]
        min_overlaps = -(-self._percent * (len(probe) + sizes) // (100 + self._percent))
        is_feasible = (len(probe) - positions >= min_overlaps) & (sizes >= min_overlaps)
        blocks = blocks[is_feasible]
        max_positions = (sizes - min_overlaps)[is_feasible]
        starts = self._block_starts[blocks]
        ends = self._entries.searchsorted(
            blocks * self._stride + max_positions, "right"
        )
        return distinct(self._owners[expand_ranges(starts, ends - starts)])

    def _prefix_length(self, size: int | np.ndarray) -> int | np.ndarray:
        return size * (100 - self._percent) // 100 + 1


def find_similar_sets(
    elements: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's ID with the IDs of all sets, itself included, that meet the Jaccard ``threshold_pct``.

    Jaccard distance obeys the triangle inequality, so if a pivot probes ``radius`` percentage points below the
    threshold, its candidates include the matches of every set within that radius of it.
    """
    radius = min(100 - threshold_pct, threshold_pct - 1)
    sets = RankedSets(elements, sizes)
    index = BlockIndex(sets, threshold_pct - radius)
    is_processed = np.zeros(len(sizes), bool)
    position_lookup = np.full(sets.universe, -1, np.int32)
    for pivot in sets.typical_first:
        if is_processed[pivot]:
            continue
        pivot_set = sets[pivot]
        candidates = index.candidates(sets[pivot])
        candidate_sizes = sets.sizes[candidates]
        candidate_elements = sets.elements[
            expand_ranges(sets.starts[candidates], candidate_sizes)
        ]
        position_lookup[pivot_set] = np.arange(len(pivot_set))
        pivot_positions = position_lookup[candidate_elements]
        position_lookup[pivot_set] = -1
        overlaps = np.add.reduceat(
            pivot_positions >= 0,
            lengths_to_offsets(candidate_sizes)[:-1],
            dtype=np.int64,
        )
        is_processed[pivot] = True
        yield pivot, candidates[
            _meets_jaccard_threshold(
                overlaps, len(pivot_set), candidate_sizes, threshold_pct
            )
        ]

        neighbours = np.flatnonzero(
            _meets_jaccard_threshold(
                overlaps, len(pivot_set), candidate_sizes, 100 - radius
            )
            & ~is_processed[candidates]
        )
        if len(neighbours):
            differences = _PivotDifferences(
                pivot_set, candidate_elements, candidate_sizes, pivot_positions
            )
            is_processed[candidates[neighbours]] = True
            for neighbour in neighbours:
                derived_overlaps = (
                    overlaps
                    + (overlaps[neighbour] - len(pivot_set))
                    + differences.shared_with(neighbour)
                )
                yield candidates[neighbour], candidates[
                    _meets_jaccard_threshold(
                        derived_overlaps,
                        candidate_sizes[neighbour],
                        candidate_sizes,
                        threshold_pct,
                    )
                ]


class _PivotDifferences:
    """The symmetric difference between each candidate set and a pivot, indexed by set and by element."""

    def __init__(
        self,
        pivot: np.ndarray,
        elements: np.ndarray,
        sizes: np.ndarray,
        pivot_positions: np.ndarray,
    ):
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        is_added = pivot_positions < 0
        is_missing = np.ones((len(sizes), len(pivot)), bool)
        is_missing[set_ids[~is_added], pivot_positions[~is_added]] = False
        missing_set_ids, missing_positions = np.nonzero(is_missing)
        set_ids = np.append(set_ids[is_added], missing_set_ids)
        diff_elements = np.append(elements[is_added], pivot[missing_positions])
        element_order = np.argsort(diff_elements, kind="stable")
        self._elements = diff_elements[element_order]
        self._owners = set_ids[element_order]
        self._by_owner = diff_elements[np.argsort(set_ids, kind="stable")]
        self._bounds = lengths_to_offsets(np.bincount(set_ids, minlength=len(sizes)))

    def shared_with(self, set_id: int) -> np.ndarray:
        """Count, for every set, the differences from the pivot that it shares with set ``set_id``."""
        diff_elements = self._by_owner[self._bounds[set_id] : self._bounds[set_id + 1]]
        starts = self._elements.searchsorted(diff_elements, "left")
        entries = expand_ranges(
            starts, self._elements.searchsorted(diff_elements, "right") - starts
        )
        return np.bincount(self._owners[entries], minlength=len(self._bounds) - 1)


def _meets_jaccard_threshold(
    overlaps: np.ndarray, size: int, other_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return 100 * overlaps >= threshold_pct * (size + other_sizes - overlaps)
