"""Word shingle sets, and two optimizations that skip work in a set similarity join.

Both follow Wang et al. (2017), "Leveraging set relations in exact set similarity join". Each
shingle is represented by a 64-bit hash.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bounceback.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    counts_to_offsets,
    is_run_start,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
)
from bounceback.llm.texts import Words

_CHANGE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over ``width``-word shingles, with a threshold of ``percent`` percent."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive and the percentage from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in ascending order, and the count per text.

        Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
        ``width`` words produces one shingle, and a text with no words produces none.
        """
        words = Words.of(pc.ascii_lower(texts))
        padded_offsets = counts_to_offsets(words.counts + self.width)
        padded_hashes = np.zeros(padded_offsets[-1] + self.width, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        rolling_hashes = padded_hashes[: padded_offsets[-1]].copy()
        for shift in range(1, self.width):
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        shingles = mix64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
        ).view(np.int64)
        offsets = counts_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = is_run_start(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], row_sums(is_first, offsets)

    def least_size(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can be similar to a set of the given size."""
        return -(-size * self.percent // 100)

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that sets of these sizes need to reach the threshold."""
        return -(-(size + other_size) * self.percent // (100 + self.percent))

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length within which similar sets overlap, under any global order."""
        return np.minimum(size - self.least_size(size) + 1, size)

    def least_tail(self, size: np.ndarray, smaller_size: np.ndarray) -> np.ndarray:
        """Return the suffix length, matched shingle included, both sets need for a match to count."""
        return -(-(self.least_overlap(size, smaller_size) + self.least_size(size)) // 2)

    def least_matches(self, size: np.ndarray, smaller_size: np.ndarray) -> np.ndarray:
        """Return how many matches passing ``least_tail`` similar sets need, all in both prefixes."""
        return (
            self.least_overlap(size, smaller_size)
            - self.least_tail(size, smaller_size)
            + 1
        )

    def probe_lists(
        self, list_id: np.ndarray, size: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching entry pairs, with the larger set's entry first.

        Entries must be sorted by posting list, set size and position in the set. Entries of the
        same size in a list form a *block*. Each entry probes the blocks of compatible sizes up to
        its own. It scans each block until the remaining suffix is too short, and skips the rest.
        """
        key_stride = size.max(initial=0) + 1
        is_block_start = is_run_start(list_id, size)
        block_start = np.flatnonzero(is_block_start)
        block_key = (list_id * key_stride + size)[is_block_start]
        entry_key = (np.cumsum(is_block_start) - 1) * key_stride + position

        max_overlap = 2 * (size - position) - self.least_size(size)
        max_size = np.minimum(
            max_overlap * (100 + self.percent) // self.percent - size, size
        )
        first_block = np.searchsorted(
            block_key, list_id * key_stride + self.least_size(size)
        )
        end_block = np.searchsorted(block_key, list_id * key_stride + max_size, "right")
        n_blocks = np.maximum(end_block - first_block, 0)
        probe_idx = counts_to_row_indices(n_blocks)
        block_idx = concat_ranges(first_block, n_blocks)

        start = block_start[block_idx]
        max_position = size[start] - self.least_tail(size[probe_idx], size[start])
        stop = np.searchsorted(
            entry_key, block_idx * key_stride + max_position, "right"
        )
        n_matches = np.maximum(np.minimum(stop, probe_idx) - start, 0)
        return np.repeat(probe_idx, n_matches), concat_ranges(start, n_matches)


class SetGroup(NamedTuple):
    """A group of similar sets, delta-encoded against one member, the ``anchor``.

    Set ``owners[i]`` adds the shingle ``changes[i]`` if ``signs[i]`` is 1, and removes it if -1.
    ``changes`` is sorted in ascending order.
    """

    ids: np.ndarray
    sizes: np.ndarray
    anchor: np.ndarray
    changes: np.ndarray
    owners: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray) -> "SetGroup":
        """Encode ``ShingleSimilarity.sets`` output with the anchor that minimizes total changes."""
        offsets = counts_to_offsets(sizes)
        owners = counts_to_row_indices(sizes)
        _, inverse, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        anchor_idx = row_sums(2 * frequencies[inverse] - len(ids), offsets).argmax()
        anchor = shingles[offsets[anchor_idx] : offsets[anchor_idx + 1]]
        indices, in_anchor = lookup_sorted(shingles, anchor)
        is_removed = np.ones((len(ids), len(anchor)), bool)
        is_removed[owners[in_anchor], indices[in_anchor]] = False
        removed_owners, removed_idx = np.nonzero(is_removed)
        changes = np.append(shingles[~in_anchor], anchor[removed_idx])
        signs = np.repeat([1, -1], [len(changes) - len(removed_idx), len(removed_idx)])
        order = np.argsort(changes, kind="stable")
        owners = np.append(owners[~in_anchor], removed_owners)
        return cls(ids, sizes, anchor, changes[order], owners[order], signs[order])

    def overlaps(self, other: "SetGroup") -> np.ndarray:
        """Return the matrix of intersection sizes between this group's sets and ``other``'s.

        Only the anchors are intersected. Every other result is derived from the anchor's by
        applying that set's changes, so the cost scales with the deltas rather than the set sizes.
        """
        anchor_overlap = lookup_sorted(self.anchor, other.anchor)[1].sum()
        base_overlaps = anchor_overlap + other._gains_against(self.anchor)
        overlap_matrix = base_overlaps + self._gains_against(other.anchor)[:, None]
        changed_in_both = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(changed_in_both), _CHANGE_BATCH_SIZE):
            batch = changed_in_both[start : start + _CHANGE_BATCH_SIZE]
            overlap_matrix += self._signs_at(batch) @ other._signs_at(batch).T
        return overlap_matrix.astype(np.int64)

    def _gains_against(self, shingles: np.ndarray) -> np.ndarray:
        """Return each set's overlap with ``shingles`` minus the anchor's overlap."""
        deltas = self.signs * lookup_sorted(self.changes, shingles)[1]
        return np.bincount(self.owners, deltas, len(self.ids)).astype(np.float64)

    def _signs_at(self, shingles: np.ndarray) -> np.ndarray:
        indices, is_found = lookup_sorted(self.changes, shingles)
        signs = np.zeros((len(self.ids), len(shingles)), np.float32)
        signs[self.owners[is_found], indices[is_found]] = self.signs[is_found]
        return signs


def lookup_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each value in ``sorted_values``, and a mask of the values found."""
    if not len(sorted_values):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return indices, sorted_values[indices] == values
