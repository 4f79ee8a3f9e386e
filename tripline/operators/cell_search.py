"""Task-local k-nearest-neighbour search over the rows of one cell, used by the neighbour join."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from tripline.operators.batches import group_by_key
from tripline.operators.cells import split_space

SCAN_QUERIES, SCAN_CANDIDATES = 256, 512

# Ties can inflate a shortlist, so compute its distances in chunks of about this many elements.
MAX_VALUES_PER_CHUNK = 262_144

MATCH_DTYPE = np.dtype(
    [("query", np.int64), ("candidate", np.int64), ("squared", np.float64)]
)


class PointSet(NamedTuple):
    """Query or candidate points. A pair is eligible if its `bits` bitmasks overlap."""

    points: np.ndarray
    bits: np.ndarray


def search(
    queries: PointSet,
    candidates: PointSet,
    k: int,
    max_sq_dist: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Return up to k matches per query within squared distance `max_sq_dist`, in rank order.

    Matches are MATCH_DTYPE records, with ties broken by lower candidate index. The cell is
    indexed with a k-d tree: each query scans its own leaf, then only the leaves within the
    k-th distance found there.
    """
    if not len(queries.points) or not len(candidates.points):
        return np.empty(0, MATCH_DTYPE)
    tree = split_space(candidates.points, SCAN_CANDIDATES)
    leaf_members = group_by_key(
        np.arange(len(candidates.points)), tree.home(candidates.points)
    )

    def scan_leaves(rows, leaves):
        for leaf, query_ids in group_by_key(rows, leaves).items():
            chunks = _iter_chunks(query_ids, SCAN_QUERIES), _iter_chunks(
                leaf_members[leaf], SCAN_CANDIDATES
            )
            yield from (
                _scan_candidates(queries, candidates, *pair, k)
                for pair in product(*chunks)
            )

    query_leaves = tree.home(queries.points)
    matches = _top_k_matches(
        np.concatenate([*scan_leaves(np.arange(len(query_leaves)), query_leaves)]), k
    )
    sq_radius = np.minimum(
        max_sq_dist, kth_squared_distance(matches, len(query_leaves), k)
    )
    rows, leaves = tree.within(queries.points, sq_radius)
    pending = leaves != query_leaves[rows]
    matches = _top_k_matches(
        np.concatenate([matches, *scan_leaves(rows[pending], leaves[pending])]), k
    )
    return matches[matches["squared"] <= sq_radius[matches["query"]]]


def kth_squared_distance(ranked: np.ndarray, num_queries: int, k: int) -> np.ndarray:
    """Return each query's k-th squared distance, or infinity if it has fewer than k matches."""
    kth_matches = ranked[_ranks_within_query(ranked) == k - 1]
    sq_dist = np.full(num_queries, np.inf)
    sq_dist[kth_matches["query"]] = kth_matches["squared"]
    return sq_dist


def _iter_chunks(rows: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _scan_candidates(
    queries: PointSet,
    candidates: PointSet,
    query_ids: np.ndarray,
    cand_ids: np.ndarray,
    k: int,
) -> np.ndarray:
    """Shortlist by matrix product, allowing for rounding error, then compute exact distances."""
    query_pts = queries.points[query_ids]
    cand_pts = candidates.points[cand_ids]
    left = query_pts - cand_pts[0]
    right = cand_pts - cand_pts[0]
    sq_norms = np.einsum("ij,ij->i", right, right)
    eligible = (queries.bits[query_ids, None] & candidates.bits[cand_ids]) != 0
    approx_scores = np.where(eligible, sq_norms - (2 * left) @ right.T, np.inf)
    kth = min(k, len(cand_ids)) - 1
    tolerance = 1e-12 * (np.einsum("ij,ij->i", left, left) + sq_norms.max())
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance
    row, col = np.nonzero(eligible & (approx_scores <= cutoff[:, None]))
    matches = np.empty(len(row), MATCH_DTYPE)
    matches["query"], matches["candidate"] = query_ids[row], cand_ids[col]
    for chunk in _iter_chunks(
        np.arange(len(row)), MAX_VALUES_PER_CHUNK // max(query_pts.shape[1], 1) + 1
    ):
        matches["squared"][chunk] = (
            (query_pts[row[chunk]] - cand_pts[col[chunk]]) ** 2
        ).sum(axis=1)
    return _top_k_matches(matches, k) if len(row) > 2 * k * len(query_ids) else matches


def _top_k_matches(matches: np.ndarray, k: int) -> np.ndarray:
    ranked = matches[
        np.lexsort([matches[name] for name in ("candidate", "squared", "query")])
    ]
    return ranked[_ranks_within_query(ranked) < k]


def _ranks_within_query(ranked: np.ndarray) -> np.ndarray:
    counts = np.bincount(ranked["query"])
    return np.arange(len(ranked)) - np.repeat(counts.cumsum() - counts, counts)
