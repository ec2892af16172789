"""An M-tree with best-first maximum inner product search, based on Ciaccia, Patella and Zezula, "M-tree: An Efficient
Access Method for Similarity Search in Metric Spaces" (1997).

The inner product is not a metric, so each vector is augmented with a component that gives all vectors the same norm.
Queries use zero for that component. The Euclidean nearest neighbors then have the highest inner products.
"""

import heapq
import math
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Bounds are widened by this fraction of the vector norms, well above any rounding error in a distance.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Each entry stores a point and its distance to the parent entry's point.

    In a leaf, ``targets`` are vector ids and ``radii`` are zero. In an internal node, they are the child page numbers
    and the covering radii of their subtrees.
    """

    is_leaf: bool
    targets: np.ndarray
    points: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


class SearchResult(NamedTuple):
    ids: np.ndarray
    scores: np.ndarray
    n_products: int


def build_pages(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Bulk-load a tree top-down by assigning each point to its nearest sampled pivot. Page 0 is the root."""
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([np.sqrt(sq_norms.max() - sq_norms), vectors])
    rng = np.random.default_rng(0)
    pages = []
    pending = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
    while pending:
        members, parent_distances = pending.popleft()
        member_points = points[members]
        if len(members) <= page_size:
            pages.append(
                Page(
                    True,
                    ids[members],
                    member_points,
                    parent_distances,
                    np.zeros(len(members)),
                )
            )
            continue
        pivots = rng.choice(
            len(members), min(page_size, 2 * len(members) // page_size), replace=False
        )
        products = member_points @ member_points[pivots].T
        # Duplicate points can be equidistant from several pivots. Random tie-breaking keeps the tree shallow.
        nearest = (
            products + rng.random(products.shape) * _TOLERANCE * (sq_norms.max() or 1)
        ).argmax(axis=1)
        nearest[pivots] = np.arange(len(pivots))
        pivot_distances = np.linalg.norm(
            member_points - member_points[pivots[nearest]], axis=1
        )
        groups = [np.flatnonzero(nearest == pivot) for pivot in range(len(pivots))]
        children = len(pages) + len(pending) + 1 + np.arange(len(pivots))
        radii = np.array([pivot_distances[group].max() for group in groups])
        pages.append(
            Page(
                False, children, member_points[pivots], parent_distances[pivots], radii
            )
        )
        pending.extend((members[group], pivot_distances[group]) for group in groups)
    return pages


def search_pages(
    pages: Sequence[Page], vector: np.ndarray, k: int, min_score: float = -math.inf
) -> SearchResult:
    """Search best-first for the top ``k`` inner products of at least ``min_score``, breaking ties by smallest id."""
    sample_point = pages[0].points[0]
    query = np.zeros(len(sample_point))
    query[1 : len(vector) + 1] = vector[: len(query) - 1]
    # The squared distance to any point is this sum minus twice the inner product.
    sq_norm_sum = query @ query + sample_point @ sample_point
    slack = _TOLERANCE * math.sqrt(sq_norm_sum)
    ids = np.empty(0, np.int64)
    scores = np.empty(0)
    n_products = 0
    search_radius = math.sqrt(max(sq_norm_sum - 2 * min_score, 0)) + slack
    queue = [(0.0, 0, 0.0)]
    while queue and queue[0][0] <= search_radius:
        _, page_no, parent_distance = heapq.heappop(queue)
        page = pages[page_no]
        # Prune entries using the triangle inequality on stored distances before computing any inner products.
        (entries,) = (
            np.abs(page.parent_distances - parent_distance) - page.radii
            <= search_radius
        ).nonzero()
        products = (
            page.points if len(entries) == len(page.points) else page.points[entries]
        ) @ query
        n_products += len(entries)
        if not page.is_leaf:
            distances = np.sqrt(np.maximum(sq_norm_sum - 2 * products, 0))
            lower_bounds = distances - page.radii[entries]
            for child in zip(
                lower_bounds.tolist(),
                page.targets[entries].tolist(),
                distances.tolist(),
            ):
                heapq.heappush(queue, child)
        elif (eligible := products >= min_score).any():
            ids = np.concatenate([ids, page.targets[entries[eligible]]])
            scores = np.concatenate([scores, products[eligible]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                min_score = scores[-1]
                search_radius = math.sqrt(max(sq_norm_sum - 2 * min_score, 0)) + slack
    return SearchResult(ids, scores, n_products)
