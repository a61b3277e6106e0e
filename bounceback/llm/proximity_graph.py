"""A robust-pruned directed graph over the vectors of one shard (Subramanya et al., 2019).

Points are inserted in batches. A greedy search of the partial graph finds each point's candidate
neighbours, pruning keeps those that lie in different directions, and each kept edge is also added
in reverse, subject to pruning. Searches are vectorised across the batch.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from bounceback.llm.arrays import distinct, concat_ranges

NO_NODE = -1

_NUM_ENTRY_POINTS = 16
_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4


class Graph(NamedTuple):
    """Adjacency lists padded with ``NO_NODE``, and entry points that together reach every node."""

    edges: np.ndarray
    entries: np.ndarray

    def search(self, points: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found for each query, by descending inner product.

        Beam search expands the best nodes until none in the beam is left unexpanded. If the graph
        has fewer than ``beam`` nodes, all are returned, padded with ``NO_NODE``.
        """
        batches = np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE))
        return np.vstack([self._search_batch(points, batch, beam) for batch in batches])

    def _search_batch(
        self, points: np.ndarray, queries: np.ndarray, beam: int
    ) -> np.ndarray:
        nodes = np.full((len(queries), beam), NO_NODE)
        scores = np.full(nodes.shape, -np.inf, points.dtype)
        is_open = np.zeros(nodes.shape, bool)
        is_visited = np.zeros((len(queries), len(points) + 1), bool)
        is_visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        candidate_sets = [
            np.broadcast_to(self.entries, (len(queries), len(self.entries)))
        ]
        while len(active):
            results = [(nodes[active], scores[active], is_open[active])]
            for candidates in candidate_sets:
                is_new = ~is_visited[active[:, None], candidates]
                is_visited[active[:, None], candidates] = True
                products = _inner_products(points, candidates, queries[active])
                results.append(
                    (candidates, np.where(is_new, products, -np.inf), is_new)
                )
            merged = [np.hstack(columns) for columns in zip(*results)]
            top_indices = np.argsort(-merged[1], axis=1)[:, :beam]
            for beam_state, values in zip(
                (nodes, scores, is_open), merged, strict=True
            ):
                beam_state[active] = np.take_along_axis(values, top_indices, axis=1)
            active = active[is_open[active].any(axis=1)]
            candidate_sets = []
            for _ in range(_EXPANSIONS_PER_STEP):
                first_open = is_open[active].argmax(axis=1)
                is_open[active, first_open] = False
                candidate_sets.append(self.edges[nodes[active, first_open]])
        return np.where(scores > -np.inf, nodes, NO_NODE)


@dataclass(frozen=True)
class GraphBuilder:
    """Builds a graph with at most ``degree`` edges per node, using searches of width ``beam``.

    An edge is pruned if a selected neighbour is closer to its target by a factor of ``relaxation``.
    """

    degree: int = 40
    beam: int = 64
    relaxation: float = 1.2

    def build(self, vectors: np.ndarray) -> Graph:
        """Build a graph for maximum inner product search over distinct, non-zero vectors."""
        points = _spherical_inversion(vectors)
        order = np.random.default_rng(0).permutation(len(points))
        edges = np.full((len(points), self.degree), NO_NODE)
        n_inserted = 1
        while n_inserted < len(points):
            batch = order[
                n_inserted : n_inserted
                + min(n_inserted, max(_BATCH_SIZE, n_inserted // 8))
            ]
            partial_graph = Graph(edges, order[: min(n_inserted, _NUM_ENTRY_POINTS)])
            candidates = partial_graph.search(
                points, _to_query_vectors(points[batch]), self.beam
            )
            edges[batch] = self.prune(points, batch, candidates)
            self._offer_reversed(points, edges, batch)
            n_inserted += len(batch)
        max_norm_nodes = np.argsort(-points[:, -1], kind="stable")[:_NUM_ENTRY_POINTS]
        return Graph(
            edges,
            _ensure_reachability(
                edges, np.union1d(order[:_NUM_ENTRY_POINTS], max_norm_nodes)
            ),
        )

    def prune(
        self, points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Select each node's edges from its candidates, in order of increasing distance.

        A strict pass runs before the relaxed one; otherwise a dense cluster would fill every slot
        with intra-cluster edges.
        """
        edges = np.full((len(nodes), self.degree), NO_NODE)
        for start in range(0, len(nodes), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            similarity = _inner_products(
                points, candidates[batch], _to_query_vectors(points[nodes[batch]])
            )
            order = np.argsort(
                np.where(candidates[batch] == NO_NODE, np.inf, -similarity), axis=1
            )
            ranked = np.take_along_axis(candidates[batch], order, axis=1)
            ranked = ranked[:, : (ranked != NO_NODE).sum(axis=1).max()]
            displacements = points.take(ranked, axis=0)
            displacements -= points[nodes[batch], None]
            displacements[..., -1] = 0
            is_selected = self._diverse(
                displacements @ displacements.mT, ranked != NO_NODE
            )
            edges[batch][np.arange(self.degree) < is_selected.sum(axis=1)[:, None]] = (
                ranked[is_selected]
            )
        return edges

    def _diverse(self, gram: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
        """Return a mask of candidates to keep, given the Gram matrix of node-to-candidate vectors."""
        sq_norms = np.diagonal(gram, axis1=1, axis2=2).copy()
        is_selected = np.zeros_like(is_valid)
        free_slots = np.full(len(is_valid), self.degree)
        min_sq_dists = np.full(sq_norms.shape, np.inf, sq_norms.dtype)
        for factor in (1.0, self.relaxation**2):
            for rank in range(is_valid.shape[1]):
                is_diverse = factor * min_sq_dists[:, rank] > sq_norms[:, rank]
                rows = np.flatnonzero(
                    is_diverse
                    & is_valid[:, rank]
                    & ~is_selected[:, rank]
                    & (free_slots > 0)
                )
                is_selected[rows, rank] = True
                free_slots[rows] -= 1
                sq_dists = (
                    sq_norms[rows] + sq_norms[rows, rank, None] - 2 * gram[rows, rank]
                )
                min_sq_dists[rows] = np.minimum(min_sq_dists[rows], sq_dists)
        return is_selected

    def _offer_reversed(
        self, points: np.ndarray, edges: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add reverse edges for ``sources`` in place, pruning nodes that then exceed ``degree``."""
        row, column = np.nonzero(edges[sources] != NO_NODE)
        order = np.argsort(edges[sources[row], column], kind="stable")
        source = sources[row[order]]
        target = edges[sources[row], column][order]
        round_ids, slots = np.divmod(concat_ranges(0, np.bincount(target)), self.degree)
        for in_round in (
            round_ids == round_id for round_id in range(round_ids.max() + 1)
        ):
            nodes, row = np.unique(target[in_round], return_inverse=True)
            merged = np.hstack(
                [edges[nodes], np.full((len(nodes), self.degree), NO_NODE)]
            )
            merged[row, (merged != NO_NODE).sum(axis=1)[row] + slots[in_round]] = (
                source[in_round]
            )
            exceeds_degree = merged[:, self.degree] != NO_NODE
            edges[nodes] = merged[:, : self.degree]
            edges[nodes[exceeds_degree]] = self.prune(
                points, nodes[exceeds_degree], merged[exceeds_degree]
            )


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each query with every node in the matching row of ``nodes``."""
    return (points.take(nodes, axis=0) @ queries[:, :, None])[..., 0]


def _spherical_inversion(vectors: np.ndarray) -> np.ndarray:
    """Invert the vectors in a sphere and append minus half of each result's squared norm.

    Edges between nearby inverted points lead to large inner products even when the vectors differ
    in norm (Zhou et al., 2019). Vectors of equal norm keep their relative distances.
    """
    scaled = vectors / np.abs(vectors).max()
    inverted = scaled / np.square(scaled).sum(axis=1, keepdims=True).clip(1e-24)
    return np.column_stack([inverted, -np.square(inverted).sum(axis=1) / 2]).astype(
        np.float32
    )


def _to_query_vectors(points: np.ndarray) -> np.ndarray:
    """Build queries whose inner product is larger for closer ``_spherical_inversion`` points."""
    return np.column_stack([points[:, :-1], np.ones(len(points), points.dtype)])


def _ensure_reachability(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Add entry points until every node is reachable, since pruning can disconnect nodes."""
    is_visited = np.zeros(len(edges) + 1, bool)
    frontier = entry_points
    is_visited[NO_NODE] = True
    while len(frontier):
        is_visited[frontier] = True
        frontier = distinct(edges[frontier].ravel())
        frontier = frontier[~is_visited[frontier]]
        if not len(frontier):
            frontier = np.flatnonzero(~is_visited)[:1]
            entry_points = np.append(entry_points, frontier)
    return entry_points
