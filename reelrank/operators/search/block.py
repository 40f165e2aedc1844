"""In-memory search within one task: score a batch of queries against a block of candidates."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.functions.matrices import (
    flatten,
    concat_ranges,
    to_list_array,
    lists_to_matrix,
    to_numpy,
)
from reelrank.functions.ties import argsort_by_group_and_score

Rows = pa.Table | pa.RecordBatch

HITS_SCHEMA = "query_id BIGINT, position INT, candidate_id BIGINT, score DOUBLE"

# Sentinel score floor for a query that has not found k candidates yet.
NO_FLOOR = -1e100
# All candidates tie for an all-zero query and ties break by id, so scan the smallest ids first.
LOWEST_IDS = 256

_QUERY_BATCH_SIZE = 512
_CANDIDATES_PER_STEP = 1024
_GROUP_SIZE = 16
_GROUPS_PER_CHUNK = 8192


class ProjectedQueries(NamedTuple):
    """Queries in whitened space.

    A candidate whose projection onto ``direction`` is ``p`` scores ``base + gain * p``.
    """

    direction: np.ndarray
    base: np.ndarray
    gain: np.ndarray
    tie_margin: np.ndarray


class WhiteningTransform:
    """PCA whitening that centers the candidates and scales each principal axis to unit variance.

    In whitened space a query ranks candidates by their projection onto its direction, which is at
    most their radius. The bound holds for any such transform; fitting the transform to the
    candidates only makes it tight.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.center = vectors.mean(axis=0)
        centered = vectors - self.center
        # With fewer vectors than dimensions, the vectors span only a subspace.
        basis = np.linalg.qr(centered.T)[0] if len(vectors) < vectors.shape[1] else None
        reduced = centered if basis is None else centered @ basis
        covariance = reduced.T @ reduced / len(vectors)
        variances, axes = np.linalg.eigh(covariance)
        self.axes = axes if basis is None else basis @ axes
        self.spread = np.sqrt(np.abs(variances) + (1e-6 * np.trace(covariance) or 1.0))

    def locate(self, candidates: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each candidate."""
        return (candidates - self.center) @ self.axes / self.spread

    def radius(self, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's L2 norm in whitened space."""
        return np.linalg.norm(self.locate(candidates), axis=1)

    def aim(self, queries: np.ndarray) -> ProjectedQueries:
        """Project the queries into whitened space."""
        scaled = queries @ self.axes * self.spread
        base = queries @ self.center
        gain = np.linalg.norm(scaled, axis=1)
        gain[gain == 0] = 1.0
        return ProjectedQueries(
            scaled / gain[:, None], base, gain, 1e-9 * (1 + (1 + np.abs(base)) / gain)
        )

    def radius_needed(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Return the minimum radius a candidate needs to beat or tie each query's score floor."""
        projected = self.aim(queries)
        return np.maximum(
            (floors - projected.base) / projected.gain - projected.tie_margin, 0.0
        )


class CandidateBlock:
    """In-memory candidates, sorted by descending radius so that a scan can terminate early.

    Top-k selection over all scores would cost several times as much as computing them. Instead, a
    coarse float32 scan keeps only the maximum of each small group of candidates. The few groups
    that could contain a hit, allowing for rounding error, are then rescored exactly.
    """

    def __init__(
        self,
        candidates: Rows,
        cosine: bool = False,
        frame: WhiteningTransform | None = None,
    ) -> None:
        ids = to_numpy(candidates["candidate_id"])
        vectors = to_vector_matrix(candidates["vector"], cosine)
        self.cosine = cosine
        self.frame = frame or WhiteningTransform(vectors)
        radius = self.frame.radius(vectors)
        self.rounding = (
            2 * (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps) * radius.max()
        )
        radius[np.argsort(ids)[:LOWEST_IDS]] = np.inf
        order = np.lexsort((ids, -radius))
        self.ids, self.radius = ids[order], radius[order]
        self.by_id = np.argsort(self.ids)
        self.vectors = np.pad(vectors[order], [(0, -len(ids) % _GROUP_SIZE), (0, 0)])
        self.points = self.frame.locate(self.vectors).astype(np.float32)

    def search(
        self, queries: Rows, k: int, pruning_factor: float = 1.0
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` candidates in this block for each query.

        Queries may include ``excluded``, a list of candidate ids, and ``floor``, a lower bound on
        the k-th best score from an earlier pass. A ``pruning_factor`` below 1 terminates the scan
        earlier and may miss hits with a small radius.
        """
        for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            vectors = to_vector_matrix(batch["vector"], self.cosine)
            excluded_keys = self._banned(batch)
            group_mask, cutoffs = self._scan(
                vectors, _get_score_floors(batch), excluded_keys, k, pruning_factor
            )
            for rows, groups in _iter_index_chunks(group_mask):
                rows, columns, scores = self._rescore(
                    vectors, rows, groups, cutoffs, excluded_keys
                )
                yield _select_top_k_hits(
                    to_numpy(batch["query_id"]), rows, self.ids[columns], scores, k
                )

    def shortlists(
        self, queries: pa.RecordBatch, k: int, pruning_factor: float
    ) -> pa.RecordBatch:
        """Return one row per query: its id, vector, ranked hit ids (``best``) and score floor."""
        row_indices = np.arange(queries.num_rows)
        indexed_queries = queries.drop_columns("query_id").append_column(
            "query_id", pa.array(row_indices)
        )
        hits = pa.Table.from_batches(self.search(indexed_queries, k, pruning_factor))
        rows, positions, ids, scores = map(to_numpy, hits.columns)
        floors = np.full(len(row_indices), NO_FLOOR)
        floors[rows[positions == k]] = scores[positions == k]
        return pa.record_batch(
            {
                "query_id": queries["query_id"],
                "vector": queries["vector"],
                "best": to_list_array(
                    ids, np.bincount(rows, minlength=len(row_indices))
                ),
                "floor": floors,
            }
        )

    def listed_hits(self, shortlists: Rows) -> Iterator[pa.RecordBatch]:
        """Rebuild the output of ``search`` by scoring only the shortlisted candidates."""
        for start in range(0, shortlists.num_rows, _QUERY_BATCH_SIZE):
            batch = shortlists.slice(start, _QUERY_BATCH_SIZE)
            ids, lengths = flatten(batch["best"])
            candidates = self.vectors[
                self.by_id[self.ids.searchsorted(ids, sorter=self.by_id)]
            ]
            queries = to_vector_matrix(batch["vector"], self.cosine).repeat(
                lengths, axis=0
            )
            yield pa.record_batch(
                {
                    "query_id": to_numpy(batch["query_id"]).repeat(lengths),
                    "position": concat_ranges(np.ones_like(lengths), lengths).astype(
                        np.int32
                    ),
                    "candidate_id": ids,
                    "score": np.einsum("gd,gd->g", candidates, queries),
                }
            )

    def _scan(
        self,
        queries: np.ndarray,
        floors: np.ndarray,
        excluded_keys: np.ndarray,
        k: int,
        pruning_factor: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per query, a mask of the groups that may hold a top-k hit and a score cutoff."""
        projected = self.frame.aim(queries)
        directions = projected.direction.astype(np.float32)
        margins = projected.tie_margin + self.rounding
        projected_floors = (
            ((floors - projected.base) / projected.gain)
            .clip(-1e30, 1e30)
            .astype(np.float32)
        )
        top_scores = np.repeat(projected_floors[:, None], k, axis=1)
        n_excluded = np.bincount(
            excluded_keys % _QUERY_BATCH_SIZE, minlength=len(queries)
        )
        needs_more_steps = queries.any(axis=1) | (n_excluded + k > LOWEST_IDS)
        active, group_maxima = np.arange(len(queries)), []
        for start in range(0, len(self.ids), _CANDIDATES_PER_STEP):
            if start:
                can_improve = (
                    pruning_factor * self.radius[start] >= top_scores[:, 0] - margins
                )
                active = np.flatnonzero(needs_more_steps & can_improve)
            if not active.size:
                break
            scores = (
                self.points[start : start + _CANDIDATES_PER_STEP] @ directions[active].T
            )
            scores[len(self.ids) - start :] = -np.inf
            _mask_excluded_pairs(scores, start, active, excluded_keys)
            step_maxima = scores.reshape(-1, _GROUP_SIZE, active.size).max(axis=1).T
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], step_maxima]), -k, axis=1
            )[:, -k:]
            group_maxima.append(
                np.full((len(queries), step_maxima.shape[1]), -np.inf, np.float32)
            )
            group_maxima[-1][active] = step_maxima
        cutoffs = top_scores[:, 0] - margins
        return (
            np.hstack(group_maxima) >= cutoffs[:, None],
            projected.base + projected.gain * cutoffs,
        )

    def _rescore(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        groups: np.ndarray,
        cutoffs: np.ndarray,
        excluded_keys: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, candidate index and score of non-excluded pairs that meet the cutoff."""
        group_vectors = self.vectors.reshape(-1, _GROUP_SIZE, queries.shape[1])[groups]
        scores = np.einsum("gmd,gd->gm", group_vectors, queries[rows])
        pair_idx, offsets = np.divmod(
            np.flatnonzero(scores >= cutoffs[rows, None]), _GROUP_SIZE
        )
        rows = rows[pair_idx]
        columns = groups[pair_idx] * _GROUP_SIZE + offsets
        scores = scores[pair_idx, offsets]
        pair_keys = columns * _QUERY_BATCH_SIZE + rows
        is_excluded = (
            np.append(excluded_keys, -1)[np.searchsorted(excluded_keys, pair_keys)]
            == pair_keys
        )
        is_valid = (columns < len(self.ids)) & ~is_excluded
        return rows[is_valid], columns[is_valid], scores[is_valid]

    def _banned(self, queries: Rows) -> np.ndarray:
        """Return this block's excluded pairs as sorted keys encoding candidate and query index."""
        if "excluded" not in queries.schema.names:
            return np.empty(0, np.int64)
        ids, lengths = flatten(queries["excluded"])
        sorted_idx = np.searchsorted(self.ids, ids, sorter=self.by_id).clip(
            max=len(self.ids) - 1
        )
        rows = np.repeat(np.arange(len(lengths)), lengths)
        columns = self.by_id[sorted_idx]
        return np.sort((columns * _QUERY_BATCH_SIZE + rows)[self.ids[columns] == ids])


def to_vector_matrix(column: pa.Array | pa.ChunkedArray, cosine: bool) -> np.ndarray:
    """Convert a vector column to a matrix, L2-normalizing each row for cosine search."""
    vectors = lists_to_matrix(column)
    return (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True) if cosine else vectors
    )


def _get_score_floors(queries: Rows) -> np.ndarray:
    if "floor" in queries.schema.names:
        return to_numpy(queries["floor"])
    return np.full(queries.num_rows, NO_FLOOR)


def _mask_excluded_pairs(
    scores: np.ndarray, start: int, active: np.ndarray, excluded_keys: np.ndarray
) -> None:
    """Set the scores of excluded pairs in one scan step to ``-inf``, in place."""
    lo, hi = excluded_keys.searchsorted(
        [start * _QUERY_BATCH_SIZE, (start + _CANDIDATES_PER_STEP) * _QUERY_BATCH_SIZE]
    )
    columns, rows = np.divmod(excluded_keys[lo:hi], _QUERY_BATCH_SIZE)
    active_idx = active.searchsorted(rows) % len(active)
    is_active = active[active_idx] == rows
    scores[columns[is_active] - start, active_idx[is_active]] = -np.inf


def _iter_index_chunks(
    group_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over the selected (query, group) indices in chunks of whole queries.

    Chunking limits memory use when many scores are tied.
    """
    rows, groups = np.divmod(np.flatnonzero(group_mask), group_mask.shape[1])
    starts = np.searchsorted(rows, rows[_GROUPS_PER_CHUNK::_GROUPS_PER_CHUNK])
    return zip(np.split(rows, starts), np.split(groups, starts))


def _select_top_k_hits(
    query_ids: np.ndarray,
    rows: np.ndarray,
    candidate_ids: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` scored pairs in rank order; ``rows`` must be ascending."""
    order = argsort_by_group_and_score(rows.astype(np.int16), scores, candidate_ids)
    positions = np.arange(1, len(order) + 1) - np.searchsorted(rows, rows)
    order = order[positions <= k]
    positions = positions[positions <= k]
    return pa.record_batch(
        {
            "query_id": query_ids[rows[order]],
            "position": positions.astype(np.int32),
            "candidate_id": candidate_ids[order],
            "score": scores[order],
        }
    )
