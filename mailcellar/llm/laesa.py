"""Batched exact nearest-neighbour search using LAESA (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance from a point to an entry is at least the difference of their distances to any
pivot. Entries are evaluated in order of this lower bound, until it exceeds the point's best distance so far.
"""

from typing import NamedTuple

import numpy as np

# Bounds are computed in single precision, so allow this much error relative to the underlying distances.
_TOLERANCE = 1e-6

# Sized so that the bounds for one batch fit in the CPU cache.
_POINTS_PER_BATCH = 256

# The candidates per round double up to this limit. Smaller rounds prune more, larger ones cost less per candidate.
_MAX_CANDIDATES_PER_ROUND = 32


class NearestResult(NamedTuple):
    """The nearest entry and its squared distance for each point, and the total number of distance evaluations."""

    entries: np.ndarray
    errors: np.ndarray
    n_evaluated: int


def choose_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal for the tightest bounds. Pivots repeat if there are too few points."""
    pivot_indices = [int(distances(points, points[:1]).argmax())]
    while len(pivot_indices) < n_pivots:
        pivot_indices.append(
            int(distances(points, points[pivot_indices]).min(axis=1).argmax())
        )
    return points[pivot_indices]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from every integer point to every pivot."""
    return np.sqrt(
        np.column_stack([_squared_norms(points - pivot) for pivot in pivots])
    ).astype(np.float32)


def find_nearest(
    points: np.ndarray,
    pivot_dists: np.ndarray,
    entries: np.ndarray,
    entry_pivot_dists: np.ndarray,
) -> NearestResult:
    """Find each point's nearest entry by squared distance, breaking ties by lowest index. Needs at least one point."""
    dtype = _choose_distance_dtype(points, entries)
    points, entries = points.astype(dtype), entries.astype(dtype)
    batch_results = [
        _search(
            points[i : i + _POINTS_PER_BATCH],
            pivot_dists[i : i + _POINTS_PER_BATCH],
            entries,
            entry_pivot_dists,
        )
        for i in range(0, len(points), _POINTS_PER_BATCH)
    ]
    nearest, errors, n_evaluated = zip(*batch_results)
    return NearestResult(
        np.concatenate(nearest),
        np.concatenate(errors, dtype=np.int64),
        sum(n_evaluated),
    )


def _choose_distance_dtype(points: np.ndarray, entries: np.ndarray) -> type:
    """Choose an integer dtype that holds every squared distance without overflow, preferring int32 for speed."""
    max_abs = int(max(np.abs(points).max(), np.abs(entries).max()))
    return np.int32 if points.shape[1] * (2 * max_abs) ** 2 < 2**31 else np.int64


def _search(
    points: np.ndarray,
    pivot_dists: np.ndarray,
    entries: np.ndarray,
    entry_pivot_dists: np.ndarray,
) -> NearestResult:
    order, bounds = _sort_by_bound(_lower_bounds(pivot_dists, entry_pivot_dists))
    slack = _TOLERANCE * (pivot_dists.max(axis=1) + entry_pivot_dists.max())
    point_sq_norms = _squared_norms(points)
    entry_sq_norms = _squared_norms(entries)
    sq_dists = np.full(order.shape, -1, points.dtype)
    sq_dists[:, 0] = errors = _squared_norms(points - entries[order[:, 0]])
    active = np.arange(len(points))
    n_visited = 1
    n_evaluated = len(points)
    while n_visited < len(entries):
        active = active[
            bounds[active, n_visited] <= np.sqrt(errors[active]) + slack[active]
        ]
        if not len(active):
            break
        ranks = slice(n_visited, n_visited + min(n_visited, _MAX_CANDIDATES_PER_ROUND))
        candidates = order[active, ranks].astype(np.intp)
        products = np.einsum(
            "pwi,pi->pw", entries.take(candidates, axis=0), points[active]
        )
        sq_dists[active, ranks] = new_errors = (
            point_sq_norms[active, None] + entry_sq_norms[candidates] - 2 * products
        )
        errors[active] = np.minimum(errors[active], new_errors.min(axis=1))
        n_visited += candidates.shape[1]
        n_evaluated += candidates.size
    return NearestResult(
        np.where(sq_dists == errors[:, None], order, len(entries)).min(axis=1),
        errors,
        n_evaluated,
    )


def _sort_by_bound(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's entry indices sorted by lower bound, and the sorted bounds, rounded down slightly.

    Non-negative floats sort in the same order as their bit patterns. Packing the entry index into the low bits lets a
    plain sort produce the order, several times faster than ``argsort``.
    """
    index_mask = (1 << (bounds.shape[1] - 1).bit_length()) - 1
    keys = np.sort(
        bounds.view(np.int32) & ~index_mask
        | np.arange(bounds.shape[1], dtype=np.int32),
        axis=1,
    )
    return keys & index_mask, (keys & ~index_mask).view(np.float32)


def _lower_bounds(pivot_dists: np.ndarray, entry_pivot_dists: np.ndarray) -> np.ndarray:
    bounds = np.zeros((len(pivot_dists), len(entry_pivot_dists)), np.float32)
    diffs = np.empty_like(bounds)
    for point_dists, entry_dists in zip(
        pivot_dists.T, np.ascontiguousarray(entry_pivot_dists.T)
    ):
        np.subtract(point_dists[:, None], entry_dists, out=diffs)
        np.maximum(bounds, np.abs(diffs, out=diffs), out=bounds)
    return bounds


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
