"""An M-tree over integer-valued vectors for best-first maximum inner product search.

The tree follows Ciaccia, Patella and Zezula (1997), using the Euclidean metric. Each entry of an
internal page is a routing vector with its subtree's covering radius, and every entry stores its
distance to its page's routing vector. Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, a lower bound on
the distance and the subtree's maximum squared norm give an upper bound on its scores.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import counts_to_offsets

NO_SCORE = np.iinfo(np.int64).min
_LEAF_ENTRIES = 128
_INNER_ENTRIES = 16
# Relative margin added to the terms of each upper bound, far larger than any rounding error.
_SLACK = 1e-6


class Page(NamedTuple):
    """The entries of a node. ``targets`` are vector ids in a leaf, and child page indices otherwise."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray
    top_squares: np.ndarray


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector."""
    return np.einsum("ij,ij->i", vectors, vectors)


def pairwise_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every query to every vector."""
    sq_distances = (
        squared_norms(queries)[:, None]
        + squared_norms(vectors)
        - 2 * queries @ vectors.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def score_upper_bounds(
    query_sq_norms: np.ndarray, max_sq_norms: np.ndarray, min_distances: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's score in each region at least ``min_distances`` away."""
    padded_sq_norm_sums = (query_sq_norms[:, None] + max_sq_norms + 2) * (1 + _SLACK)
    return (padded_sq_norm_sums - np.square(np.maximum(min_distances, 0))) / 2


def build_pages(ids: np.ndarray, vectors: np.ndarray) -> list[Page]:
    """Bulk-load a balanced tree. The last page is the root, with one entry for the whole tree."""
    order = _clustered_order(vectors, np.argsort(ids))
    ids, vectors, pages = ids[order], vectors[order], []

    def add_page(
        is_leaf: bool, routing_vector: np.ndarray, entries: list[np.ndarray]
    ) -> None:
        targets, members, radii, max_sq_norms = entries
        parent_distances = np.sqrt(squared_norms(members - routing_vector))
        pages.append(
            Page(is_leaf, targets, members, radii, parent_distances, max_sq_norms)
        )

    def add_subtree(start: int, capacity: int) -> tuple:
        """Append a subtree of up to ``capacity`` vectors and return its routing entry."""
        members = vectors[start : start + capacity]
        routing_vector = members[squared_norms(members - members.mean(axis=0)).argmin()]
        if capacity == _LEAF_ENTRIES:
            entries = [
                ids[start : start + capacity],
                members,
                np.zeros(len(members)),
                squared_norms(members),
            ]
        else:
            step = capacity // _INNER_ENTRIES
            children = [
                add_subtree(start + offset, step)
                for offset in range(0, len(members), step)
            ]
            entries = [np.array(column) for column in zip(*children, strict=True)]
        add_page(capacity == _LEAF_ENTRIES, routing_vector, entries)
        radius = np.sqrt(squared_norms(members - routing_vector).max())
        return len(pages) - 1, routing_vector, radius, squared_norms(members).max()

    capacity = _LEAF_ENTRIES
    while capacity < len(ids):
        capacity *= _INNER_ENTRIES
    root_entry = add_subtree(0, capacity)
    add_page(False, root_entry[1], [np.array([field]) for field in root_entry])
    return pages


class TopScores:
    """Running top ``k`` results for a batch of queries. Scores below ``min_scores`` are ignored."""

    def __init__(
        self, own_ids: np.ndarray | None, min_scores: np.ndarray, k: int
    ) -> None:
        self._own_ids = own_ids
        self.needed = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.n_computed = 0

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a query-by-vector score matrix into the top ``k``, breaking ties by smaller id."""
        self.n_computed += scores.size
        row, column = np.nonzero(scores >= self.needed[rows, None])
        query_idx = rows[row]
        candidate_ids = ids[column]
        candidate_scores = scores[row, column]
        is_better = (candidate_scores > self.scores[query_idx, -1]) | (
            candidate_ids < self.ids[query_idx, -1]
        )
        if self._own_ids is not None:
            is_better &= candidate_ids != self._own_ids[query_idx]
        updated_rows, n_new = np.unique(query_idx[is_better], return_counts=True)
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(updated_rows, k), query_idx[is_better]])
        candidate_ids = np.concatenate(
            [self.ids[updated_rows].ravel(), candidate_ids[is_better]]
        )
        candidate_scores = np.concatenate(
            [self.scores[updated_rows].ravel(), candidate_scores[is_better]]
        )
        top_idx = np.lexsort((candidate_ids, ~candidate_scores, query_idx))[
            counts_to_offsets(n_new + k)[:-1, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            candidate_ids[top_idx],
            candidate_scores[top_idx],
        )
        self.needed[updated_rows] = np.maximum(
            self.needed[updated_rows], self.scores[updated_rows, -1]
        )


def search_pages(pages: list[Page], queries: np.ndarray, top_k: TopScores) -> None:
    """Visit pages best-first by score upper bound, pruning queries that a page cannot improve."""
    query_sq_norms = squared_norms(queries)
    all_rows = np.arange(len(queries))
    initial_bounds = np.full(len(queries), np.inf)
    heap = [(-np.inf, len(pages) - 1, all_rows, np.zeros(len(queries)), initial_bounds)]
    while heap:
        _, page_idx, rows, routing_distances, page_bounds = heapq.heappop(heap)
        page = pages[page_idx]
        is_active = page_bounds >= top_k.needed[rows]
        rows = rows[is_active]

        # Prune with the triangle inequality on stored distances before computing inner products.
        min_distances = (
            np.abs(routing_distances[is_active, None] - page.parent_distances)
            - page.radii
        )
        is_candidate = (
            score_upper_bounds(query_sq_norms[rows], page.top_squares, min_distances)
            >= top_k.needed[rows, None]
        )
        rows = rows[is_candidate.any(axis=1)]
        entry_mask = is_candidate.any(axis=0)
        if not len(rows):
            continue
        targets = page.targets[entry_mask]
        vectors = page.vectors[entry_mask]
        if page.is_leaf:
            top_k.offer(rows, targets, _exact_products(queries[rows], vectors))
            continue

        entry_distances = pairwise_distances(queries[rows], vectors)
        min_distances = entry_distances - page.radii[entry_mask]
        bounds = score_upper_bounds(
            query_sq_norms[rows], page.top_squares[entry_mask], min_distances
        )
        for child, child_distances, bound in zip(
            targets, entry_distances.T, bounds.T, strict=True
        ):
            query_mask = bound >= top_k.needed[rows]
            if query_mask.any():
                heap_item = (
                    -bound[query_mask].max(),
                    child,
                    rows[query_mask],
                    child_distances[query_mask],
                    bound[query_mask],
                )
                heapq.heappush(heap, heap_item)


def _exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster doubles when no sum can exceed 2 ** 53."""
    if squared_norms(queries).max() * squared_norms(vectors).max() < 2.0**104:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _clustered_order(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows by recursive bisection between two distant pivots, splitting on page boundaries."""
    if len(rows) <= _LEAF_ENTRIES:
        return rows
    members = vectors[rows]
    left_pivot = members[squared_norms(members - members[0]).argmax()]
    right_pivot = members[squared_norms(members - left_pivot).argmax()]
    rows = rows[np.argsort(members @ (right_pivot - left_pivot), kind="stable")]
    split_idx = 1 << (len(rows) - 1).bit_length() - 1
    return np.concatenate(
        [
            _clustered_order(vectors, partition)
            for partition in np.split(rows, [split_idx])
        ]
    )
