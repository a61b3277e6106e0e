"""Lookup tables for vectorised tree scoring and SHAP values over Arrow batches.

An expression for 300 trees is too large for Spark to compile in reasonable time, and Spark has no
built-in SHAP support. Batches are arrays of shape (rows, slots), with NaN for missing values.
"""

import copy
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

# Maximum tree depth, and the number of split outcomes that fit in one byte.
MAX_DEPTH = 8

_WORD_BITS = 16


class Split(NamedTuple):
    """A tree split that sends a row left if its value at ``position`` is below the threshold."""

    position: int
    threshold: float
    missing_left: bool

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        return (
            ~(values >= self.threshold)
            if self.missing_left
            else values < self.threshold
        )


class PathStep(NamedTuple):
    """One branch on a root-to-leaf path, with the ``share`` of training weight that followed it."""

    split: Split
    left: bool
    share: float


class Leaf(NamedTuple):
    """A leaf's log-odds contribution and its path from the root."""

    value: float
    path: tuple[PathStep, ...]


class LeafMasks:
    """Scores rows without traversing the trees (Lucchese et al., "QuickScorer", 2015).

    Each interval between a slot's thresholds has a bitmask of the leaves that remain reachable.
    The bitwise AND of a row's masks selects exactly one leaf per tree.
    """

    def __init__(self, trees: Iterable[Sequence[Leaf]]):
        words = [
            tree[i : i + _WORD_BITS]
            for tree in trees
            for i in range(0, len(tree), _WORD_BITS)
        ]
        self._all_leaves = np.array([2 ** len(word) - 1 for word in words], np.uint16)
        # Each word has an extra zero entry, used when a large tree's exit leaf is in another word.
        self._values = np.zeros((len(words), _WORD_BITS + 1))
        branches_by_slot: dict[int, dict[tuple[Split, bool], list[int]]] = {}
        for word_index, word in enumerate(words):
            for bit, leaf in enumerate(word):
                self._values[word_index, bit] = leaf.value
                for split, left, _ in leaf.path:
                    branch_leaves = branches_by_slot.setdefault(
                        split.position, {}
                    ).setdefault((split, left), [])
                    branch_leaves.append(word_index * _WORD_BITS + bit)
        self._slots = {}
        for position, leaves_by_branch in branches_by_slot.items():
            thresholds = np.unique([split.threshold for split, _ in leaves_by_branch])
            # NaN sorts last, so the last interval is reserved for missing values.
            bin_edges = np.concatenate([[-np.inf], thresholds, [np.nan]])
            is_reachable = np.ones((len(words) * _WORD_BITS, len(bin_edges)), bool)
            for (split, left), leaf_indices in leaves_by_branch.items():
                is_reachable[leaf_indices] &= split.goes_left(bin_edges) == left
            masks = np.packbits(is_reachable.T.copy(), axis=1, bitorder="little").view(
                "<u2"
            )
            self._slots[position] = bin_edges[1:], masks

    def splitting_on(self, positions: Iterable[int]) -> "LeafMasks":
        """Return a copy restricted to the trees that depend on the slots at ``positions``."""
        is_affected = np.zeros(len(self._all_leaves), bool)
        for position in self._slots.keys() & positions:
            _, masks = self._slots[position]
            is_affected |= (masks != masks[0]).any(axis=0)
        subset = copy.copy(self)
        subset._all_leaves, subset._values = (
            self._all_leaves[is_affected],
            self._values[is_affected],
        )
        subset._slots = {
            position: (bin_edges, masks.compress(is_affected, axis=1))
            for position, (bin_edges, masks) in self._slots.items()
        }
        return subset

    def reachable(
        self,
        values: np.ndarray,
        positions: Iterable[int],
        initial_masks: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return bitmasks of the leaves each row can reach, given ``values`` at ``positions``."""
        masks = (
            np.tile(self._all_leaves, (len(values), 1))
            if initial_masks is None
            else initial_masks.copy()
        )
        for column, position in zip(values.T, positions, strict=True):
            if position in self._slots:
                bin_edges, slot_masks = self._slots[position]
                masks &= slot_masks.take(
                    bin_edges.searchsorted(column, side="right"), axis=0
                )
        return masks

    def total(self, masks: np.ndarray) -> np.ndarray:
        """Sum leaf values into log-odds. Each row's masks must select exactly one leaf per tree."""
        word_offsets = np.arange(0, self._values.size, _WORD_BITS + 1)
        return self._values.take(np.bitwise_count(masks - 1) + word_offsets).sum(axis=1)

    def log_odds(self, batch: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row."""
        return self.total(self.reachable(batch, range(batch.shape[1])))


class ShapleyTables:
    """Exact path-dependent TreeSHAP values (Lundberg et al., 2020) for slots or slot pairs.

    A leaf's contribution to a SHAP value depends only on the row's outcomes at the splits on its
    path. Adjacent leaves are therefore grouped into blocks of at most eight splits and precomputed
    for every combination of outcomes, so each row needs only a few lookups per tree.
    """

    def __init__(self, trees: Sequence[Sequence[Leaf]], order: int):
        """``order`` is 1 for per-slot SHAP values and 2 for pairwise interaction values."""
        leaves = [leaf for tree in trees for leaf in tree if leaf.path]
        self.targets = sorted(_cooccurring_positions(leaves, order))
        target_indices = {target: index for index, target in enumerate(self.targets)}
        self._blocks = []
        for splits, block in _blocks(leaves):
            targets = sorted(_cooccurring_positions(block, order))
            if targets:
                table = _build_shap_table(block, splits, targets) / order
                self._blocks.append(
                    (splits, [target_indices[target] for target in targets], table)
                )

    def attribute(self, batch: np.ndarray) -> np.ndarray:
        """Return SHAP values with one row per input row and one column per entry in ``targets``."""
        columns = np.ascontiguousarray(batch.T)
        splits = {
            split for block_splits, _, _ in self._blocks for split in block_splits
        }
        went_left = {
            split: split.goes_left(columns[split.position]) for split in splits
        }
        totals = np.zeros((len(self.targets), len(batch)))
        for block_splits, targets, table in self._blocks:
            outcome = np.zeros(len(batch), np.uint8)
            for split in reversed(block_splits):
                outcome += outcome
                outcome += went_left[split].view(np.uint8)
            outcome = outcome.astype(np.intp)
            for target, shap_by_outcome in zip(targets, table, strict=True):
                totals[target] += shap_by_outcome.take(outcome)
        return totals.T

    def extremes(self) -> np.ndarray:
        """Return an upper bound on the absolute SHAP value of each target."""
        bounds = np.zeros(len(self.targets))
        for _, targets, table in self._blocks:
            bounds[targets] += np.abs(table).max(axis=1)
        return bounds


def _cooccurring_positions(leaves: Iterable[Leaf], order: int) -> set[tuple[int, ...]]:
    paths = {
        tuple(sorted({step.split.position for step in leaf.path})) for leaf in leaves
    }
    return {target for positions in paths for target in combinations(positions, order)}


def _blocks(leaves: Iterable[Leaf]) -> Iterator[tuple[list[Split], list[Leaf]]]:
    """Yield ``(splits, leaves)`` blocks of consecutive leaves with at most ``MAX_DEPTH`` splits."""
    splits, block = set(), []
    for leaf in leaves:
        leaf_splits = {step.split for step in leaf.path}
        if len(splits | leaf_splits) > MAX_DEPTH:
            yield sorted(splits), block
            splits, block = set(), []
        splits |= leaf_splits
        block.append(leaf)
    yield sorted(splits), block


def _build_shap_table(
    leaves: list[Leaf], splits: list[Split], targets: list[tuple]
) -> np.ndarray:
    """Return the leaves' summed SHAP contributions, with shape (targets, split outcomes).

    A slot in the coalition weights a leaf by ``one_fractions``: 1 if the row follows all of the
    path's branches on that slot, otherwise 0. An absent slot weights it by ``zero_fractions``, the
    product of those branches' shares. The Shapley sum over coalitions equals an integral along the
    line from all slots absent to all present. The integrand is a polynomial, so Gauss-Legendre
    quadrature is exact.
    """
    positions = sorted({split.position for split in splits})
    outcomes = np.arange(2 ** len(splits))
    went_left = {split: outcomes >> bit & 1 == 1 for bit, split in enumerate(splits)}
    one_fractions = np.ones((len(positions), len(leaves), len(outcomes)))
    zero_fractions = np.ones((len(positions), len(leaves), 1))
    for leaf_index, leaf in enumerate(leaves):
        for split, left, share in leaf.path:
            one_fractions[positions.index(split.position), leaf_index] *= (
                went_left[split] == left
            )
            zero_fractions[positions.index(split.position), leaf_index] *= share
    values = np.array([[leaf.value] for leaf in leaves])
    slot_indices = np.searchsorted(positions, targets)
    nodes, weights = _QUADRATURE[max(len(leaf.path) for leaf in leaves)]
    table = np.zeros((len(targets), len(outcomes)))
    for node, weight in zip((nodes + 1) / 2, weights / 2, strict=True):
        interpolated = zero_fractions + node * (one_fractions - zero_fractions)
        slopes = (one_fractions - zero_fractions) / interpolated
        table += (
            slopes[slot_indices].prod(axis=1)
            * (weight * values * interpolated.prod(axis=0))
        ).sum(axis=1)
    return table


_QUADRATURE = {
    depth: np.polynomial.legendre.leggauss((depth + 1) // 2)
    for depth in range(1, MAX_DEPTH + 1)
}
