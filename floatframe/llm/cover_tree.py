"""Cover trees over integer vectors, with dual-tree maximum inner product search (MIPS).

The traversal follows Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). The first bound is
from Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014).
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from floatframe.llm import arrays

# The covering radius shrinks by a factor of BASE per level, or as far as MAX_CHILDREN centres allow. Without that cap,
# a full step in high dimensions would put every point in its own child node.
BASE, MAX_CHILDREN = 1.3, 8
LEAF_POINTS = 128
# Number of points scored per base case before the remaining leaves are pruned again.
BASE_CASE_POINTS = 1024
# Relative tolerance added to bounds, well above their floating-point rounding error.
BOUND_TOLERANCE = 1e-6
NO_SCORE = np.iinfo(np.int64).min


class BoundingBall(NamedTuple):
    """Bounds one or more point sets, each within ``radius`` of its ``centre`` and ``reach`` of the origin."""

    centre: np.ndarray
    radius: np.ndarray
    reach: np.ndarray

    def highest_score(self, others: BoundingBall) -> np.ndarray:
        """Return an upper bound on the inner product between points in this ball and points in each of ``others``."""
        products = others.centre @ self.centre
        norm = _norms(self.centre)
        other_norms = _norms(others.centre)
        radius_bound = (
            products + self.radius * other_norms + others.radius * (norm + self.radius)
        )
        gaps = np.maximum(
            _norms(others.centre - self.centre) - self.radius - others.radius, 0
        )
        scale = self.reach**2 + others.reach**2
        return (
            np.minimum(
                np.minimum(radius_bound, (scale - gaps**2) / 2),
                self.reach * others.reach,
            )
            + BOUND_TOLERANCE * scale
        )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", vectors, vectors))


def farthest_first_traversal(
    points: np.ndarray, max_centres: int, shrink_factor: float = np.inf
) -> tuple[list[int], np.ndarray]:
    """Select covering centres, starting from the first point, and return them with each point's nearest centre index.

    The farthest point is added as a centre until the covering radius has shrunk by ``shrink_factor`` or
    ``max_centres`` is reached. The centres are therefore at least that radius apart.
    """
    centres = [0]
    nearest = np.zeros(len(points), np.int64)
    distances = _norms(points - points[0])
    target_radius = distances.max() / shrink_factor
    while len(centres) < max_centres and distances.max() > target_radius:
        centres.append(int(distances.argmax()))
        new_distances = _norms(points - points[centres[-1]])
        nearest[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, nearest


class CoverTree(NamedTuple):
    """An array-backed cover tree rooted at node 0.

    Node ``i`` covers ``size[i]`` points starting at ``start[i]``. The first of these is its centre.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    children: np.ndarray
    radius: np.ndarray
    reach: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        order = np.argsort(ids, kind="stable")
        float_points = points.astype(np.float64)
        spans, nodes = [(0, len(ids))], []
        while len(nodes) < len(spans):
            start, size = spans[len(nodes)]
            members = order[start : start + size]
            node_points = float_points[members]
            first_child = len(spans)
            radius = _norms(node_points - node_points[0]).max()
            if size > LEAF_POINTS:
                centres, nearest = farthest_first_traversal(
                    node_points, MAX_CHILDREN, BASE
                )
                if len(centres) == 1:
                    nearest = np.arange(size) // LEAF_POINTS
                members[:] = members[
                    np.lexsort([~np.isin(np.arange(size), centres), nearest])
                ]
                child_sizes = np.bincount(nearest)
                spans += zip(
                    (start + arrays.lengths_to_offsets(child_sizes)).tolist(),
                    child_sizes.tolist(),
                )
            nodes.append(
                (
                    start,
                    size,
                    first_child,
                    len(spans) - first_child,
                    radius,
                    _norms(node_points).max(),
                )
            )
        min_dtype = np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
        return cls(
            ids[order], points[order].astype(min_dtype), *map(np.array, zip(*nodes))
        )

    def ball(self, nodes: int | np.ndarray) -> BoundingBall:
        return BoundingBall(
            self.points[self.start[nodes]].astype(np.float64),
            self.radius[nodes],
            self.reach[nodes],
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(data)))


class DualTreeSearch:
    """Finds the top-k inner products by traversing a query tree and a data tree together.

    ``floors`` holds a lower bound on each query's ``k``-th best score, or ``NO_SCORE``. A node pair is pruned when its
    upper bound is below the smallest lower bound in the query node. The comparison is strict to preserve ties.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        floors: np.ndarray,
        skip_own_id: bool,
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._skip_own_id = skip_own_id
        self.floors = floors.copy()
        self.compared = 0
        # Use float64 when it represents the scores exactly, since it multiplies much faster than int64.
        self._number = (
            np.float64 if queries.reach[0] * data.reach[0] < 2**52 else np.int64
        )

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query positions, data ids and scores for each query's top ``k`` matches, best first.

        Matches that score below the query's lower bound are omitted.
        """
        results, stack = [], [(0, np.zeros(1, np.int64))]
        while stack:
            query_node, data_nodes = stack.pop()
            first_child, n_children = (
                self._queries.first_child[query_node],
                self._queries.children[query_node],
            )
            data_nodes, bounds = self._descend(
                query_node,
                data_nodes,
                self._queries.radius[query_node] if n_children else -1,
            )
            if n_children and len(data_nodes):
                stack += [
                    (child, data_nodes)
                    for child in range(first_child, first_child + n_children)
                ]
            else:
                results.append(self._compare(query_node, data_nodes, bounds))
        return tuple(map(np.concatenate, zip(*results)))

    def _span(self, query_node: int) -> slice:
        return slice(
            self._queries.start[query_node],
            self._queries.start[query_node] + self._queries.size[query_node],
        )

    def _descend(
        self, query_node: int, data_nodes: np.ndarray, max_radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune and expand data nodes until each is a leaf or within ``max_radius``. Return them with their bounds."""
        data = self._data
        query_ball = self._queries.ball(query_node)
        min_score = self.floors[self._span(query_node)].min()
        candidates = [data_nodes[:0]]
        candidate_bounds = [np.zeros(0)]
        while len(data_nodes):
            bounds = query_ball.highest_score(data.ball(data_nodes))
            data_nodes = data_nodes[bounds >= min_score]
            bounds = bounds[bounds >= min_score]
            expand = (data.children[data_nodes] > 0) & (
                data.radius[data_nodes] > max_radius
            )
            candidates.append(data_nodes[~expand])
            candidate_bounds.append(bounds[~expand])
            data_nodes = arrays.concat_ranges(
                data.first_child[data_nodes[expand]], data.children[data_nodes[expand]]
            )
        return np.concatenate(candidates), np.concatenate(candidate_bounds)

    def _compare(
        self, query_node: int, leaves: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score a query leaf against data leaves by descending upper bound, pruning as the lower bounds tighten."""
        data = self._data
        k = self._k
        span = self._span(query_node)
        query_vectors = self._queries.points[span].astype(self._number)
        floors = self.floors[span]
        order = np.argsort(-bounds)
        leaves, bounds = leaves[order], bounds[order]
        top_scores = np.full((len(floors), k), NO_SCORE)
        matches = [np.zeros((3, 0), np.int64)]
        while len(leaves):
            batch_size = 1 + np.searchsorted(
                np.cumsum(data.size[leaves]), BASE_CASE_POINTS
            )
            members = arrays.concat_ranges(
                data.start[leaves[:batch_size]], data.size[leaves[:batch_size]]
            )
            scores = (
                query_vectors @ data.points[members].astype(self._number).T
            ).astype(np.int64)
            self.compared += scores.size
            if self._skip_own_id:
                scores[self._queries.ids[span, None] == data.ids[members]] = NO_SCORE
            top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[
                :, -k:
            ]
            np.maximum(floors, top_scores[:, 0], out=floors)
            rows, columns = np.nonzero(
                scores >= np.maximum(floors, NO_SCORE + 1)[:, None]
            )
            matches.append(
                np.stack([rows, data.ids[members[columns]], scores[rows, columns]])
            )
            is_candidate = bounds[batch_size:] >= floors.min()
            leaves = leaves[batch_size:][is_candidate]
            bounds = bounds[batch_size:][is_candidate]
        matches = np.hstack(matches)
        rows, ids, scores = matches = matches[:, matches[2] >= floors[matches[0]]]
        rows, ids, scores = matches[:, np.lexsort([ids, -scores, rows])]
        in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        return span.start + rows[in_top_k], ids[in_top_k], scores[in_top_k]
