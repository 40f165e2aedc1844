"""Executor-side ranking that treats scores differing only by floating-point error as ties."""

import numpy as np

TIE_TOLERANCE = 1e-12


def argsort_by_group_and_score(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the indices that sort by group, then by descending score.

    Adjacent scores within ``TIE_TOLERANCE`` are treated as tied and ordered by id.
    """
    order = np.lexsort((ids, -scores, groups))
    gaps = -np.diff(scores[order], prepend=np.inf)
    if not ((gaps > 0) & (gaps <= TIE_TOLERANCE)).any():
        return order
    tie_groups = np.cumsum(
        (gaps > TIE_TOLERANCE) | (np.diff(groups[order], prepend=0) != 0)
    )
    return order[np.lexsort((ids[order], tie_groups))]


def top_k_indices(
    scores: np.ndarray, ids: np.ndarray, k: int, kinds: np.ndarray | None = None
) -> np.ndarray:
    """Return the indices of the ``k`` highest scores.

    If ``kinds`` is given, ids only break ties within a kind, so up to ``k`` candidates are returned
    for each kind.
    """
    if len(scores) <= k:
        return np.arange(len(scores))
    candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k] - TIE_TOLERANCE)
    groups = np.zeros_like(candidates) if kinds is None else kinds[candidates]
    order = argsort_by_group_and_score(groups, scores[candidates], ids[candidates])
    ranks = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return candidates[order[ranks < k]]


def top_k_mask_per_row(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    rows, columns = (
        scores >= np.partition(scores, -k)[:, -k, None] - TIE_TOLERANCE
    ).nonzero()
    order = argsort_by_group_and_score(rows, scores[rows, columns], columns)
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    mask = np.zeros(scores.shape, bool)
    mask[rows[top_k], columns[top_k]] = True
    return mask
