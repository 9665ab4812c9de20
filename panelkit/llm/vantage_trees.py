"""Vantage-point trees (Yianilos, 1993) for batched nearest-neighbour search within one task."""

from collections.abc import Iterator

import numpy as np

ROWS_PER_LEAF = 128

# Relative slack on distance bounds, so that rounding error never prunes a true neighbour.
_ROUNDING_TOLERANCE = 1e-10

# An internal node is (vantage point, radius, inside subtree, outside subtree). A leaf is an array
# of row indices. Using plain values lets trees be broadcast to executors that lack this package.
VantagePointTree = tuple[np.ndarray, float, "Tree", "Tree"] | np.ndarray


def build_tree(points: np.ndarray, leaf_size: int = ROWS_PER_LEAF) -> VantagePointTree:
    """Build a tree by recursively splitting at the median distance from a vantage point."""

    def build_subtree(indices: np.ndarray) -> VantagePointTree:
        if len(indices) <= leaf_size:
            return indices
        # Peripheral points split best; the last row is farthest from the parent's vantage point.
        vantage = points[indices[-1]]
        mid = len(indices) // 2
        distances = np.linalg.norm(points[indices] - vantage, axis=1)
        order = distances.argsort(kind="stable")
        inside = build_subtree(indices[order[:mid]])
        outside = build_subtree(indices[order[mid:]])
        return vantage, distances[order[mid]], inside, outside

    return build_subtree(np.arange(len(points)))


def assign_leaves(tree: VantagePointTree, points: np.ndarray) -> np.ndarray:
    """Map arbitrary points to the leaves containing them. A leaf's id is its first row index."""
    leaf_ids = np.empty(len(points), np.int64)
    queue = [(tree, np.arange(len(points)))]
    for node, indices in queue:
        if isinstance(node, np.ndarray):
            leaf_ids[indices] = node[0]
        elif len(indices):
            vantage, radius, inside, outside = node
            is_inside = np.linalg.norm(points[indices] - vantage, axis=1) < radius
            queue += [(inside, indices[is_inside]), (outside, indices[~is_inside])]
    return leaf_ids


def find_leaves_within_radius(
    tree: VantagePointTree,
    queries: np.ndarray,
    search_radii: np.ndarray,
    pruning_factors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaves along with the indices of the queries that need to search them.

    A query searches a leaf if the lower bound on their distance, times its pruning factor, is
    within its search radius. ``search_radii`` may shrink between leaves. Queries visit their
    containing leaves first so that the radii shrink early.
    """

    def traverse(
        node: VantagePointTree,
        query_idx: np.ndarray,
        bound: np.ndarray,
        containing_only: bool,
    ):
        active = (
            bound == 0
            if containing_only
            else pruning_factors[query_idx] * bound <= search_radii[query_idx]
        )
        if isinstance(node, np.ndarray):
            yield node, query_idx[active & ((bound == 0) == containing_only)]
        elif active.any():
            query_idx, bound, (vantage, radius, inside, outside) = (
                query_idx[active],
                bound[active],
                node,
            )
            distance = np.linalg.norm(queries[query_idx] - vantage, axis=1)
            signed_gap = distance - radius
            tolerance = _ROUNDING_TOLERANCE * (distance + radius)
            for child, gap in ((inside, signed_gap), (outside, -signed_gap)):
                yield from traverse(
                    child,
                    query_idx,
                    np.maximum(bound, gap - tolerance),
                    containing_only,
                )

    for containing_only in (True, False):
        yield from traverse(
            tree, np.arange(len(queries)), np.zeros(len(queries)), containing_only
        )


class NearestNeighbours:
    """The ``k`` nearest points found so far within each query's search radius, nearest first."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        search_radii: np.ndarray,
        k: int,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.reach = search_radii.copy()
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Update the given queries' neighbours with the points of one leaf.

        A matrix product prefilters the candidate pairs before exact distances are computed.
        """
        k = self.ids.shape[1]
        batch_size = max(1, 2**22 // points.size)
        for batch in np.split(query_idx, range(batch_size, len(query_idx), batch_size)):
            queries = self.queries[batch]
            sq_norm_sums = (queries**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)
            sq_lower_bounds = (
                sq_norm_sums * (1 - _ROUNDING_TOLERANCE) - 2 * queries @ points.T
            )
            is_candidate = sq_lower_bounds <= self.reach[batch, None] ** 2
            query_pos, point_pos = np.nonzero(
                is_candidate & (ids != self.query_ids[batch, None])
            )
            exact_distances = np.linalg.norm(
                queries[query_pos] - points[point_pos], axis=1
            )
            updated = np.unique(batch[query_pos])
            pair_query_idx = np.concatenate([batch[query_pos], updated.repeat(k)])
            distances = np.concatenate(
                [exact_distances, self.distances[updated].ravel()]
            )
            candidate_ids = np.concatenate([ids[point_pos], self.ids[updated].ravel()])
            order = np.lexsort([candidate_ids, distances, pair_query_idx])
            top_k = order[
                np.searchsorted(pair_query_idx[order], updated)[:, None] + np.arange(k)
            ]
            self.distances[updated], self.ids[updated] = (
                distances[top_k],
                candidate_ids[top_k],
            )
            self.reach[updated] = np.minimum(
                self.reach[updated], self.distances[updated, -1]
            )
