"""Cosine k-NN search. Candidates are partitioned into Voronoi cells by nearest pivot. A query
searches its own cell first, then each cell whose boundary is closer than its k-th neighbour so far.

The partitioning follows Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins
using MapReduce" (2012).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode, size, xxhash64

from reelrank.functions.matrices import to_list_array, to_numpy
from reelrank.functions.vectors import is_zero_vector
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.search import passes
from reelrank.operators.search.block import CandidateBlock, to_vector_matrix
from reelrank.operators.search.passes import SearchLimits
from reelrank.operators.skew import spread
from reelrank.sources.scratch import materialize

_ROWS_PER_STEP = 256
_SAMPLE_ROWS_PER_PIVOT = 32
_KMEANS_ITERATIONS = 6


class Pivots:
    """Unit vectors that partition the sphere into cells, fitted by k-means to a shuffled sample."""

    def __init__(self, sample: np.ndarray, count: int) -> None:
        self.vectors = np.unique(sample[:count], axis=0)
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros_like(self.vectors)
            np.add.at(sums, self.cells(sample), sample)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            np.divide(sums, norms, self.vectors, where=norms > 0)

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to the cell of its nearest pivot."""
        nearest = [
            (points[rows] @ self.vectors.T).argmax(axis=1)
            for rows in _row_slices(len(points))
        ]
        return np.concatenate(nearest).astype(np.int32)

    def margins(self, points: np.ndarray, assigned_cells: np.ndarray) -> np.ndarray:
        """Return each point's distance to the hyperplane between its own cell and each cell."""
        similarities = points @ self.vectors.T
        similarity_gaps = (
            np.take_along_axis(similarities, assigned_cells[:, None], axis=1)
            - similarities
        )
        pivot_distances = np.sqrt(
            np.abs(2 - 2 * self.vectors[assigned_cells] @ self.vectors.T)
        )
        return (similarity_gaps - 1e-12) / (pivot_distances + 1e-6)


def nearest_by_cosine(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 1.0,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return each query's top ``k`` candidates by cosine similarity, excluding its own id.

    All-zero vectors have no direction and are dropped from both inputs. The result is exact unless
    ``recall`` is below 1. In that case cells are used regardless of input size, and the search
    radius is reduced to meet the target recall on a sample of queries. The number of hits per
    query is unchanged and the returned scores are still exact.
    """
    passes.validate_search_params(k, recall)
    queries = queries.filter(~is_zero_vector(col("vector"))).withColumn(
        "excluded", array("query_id")
    )
    candidates = materialize(
        _limit_duplicate_vectors(candidates.filter(~is_zero_vector(col("vector"))), k)
    )
    n_candidates, dim = candidates.agg(F.count("*"), F.max(size("vector"))).first()
    if not n_candidates:
        return passes.empty_hits(queries)
    max_broadcast_rows = limits.broadcast_values // dim
    if recall == 1 and n_candidates <= min(limits.unindexed_rows, max_broadcast_rows):
        block = CandidateBlock(candidates.toArrow(), cosine=True)
        return passes.search_broadcast(spread(queries, ["query_id"]), block, k)

    n_cells = math.ceil(limits.cells_per_root * math.sqrt(n_candidates) / dim)
    # Cap the pivots, which ship with the tasks. At 8 dimensions this allows 10 ** 12 candidates.
    n_cells = max(1, min(n_cells, max_broadcast_rows))
    n_sampled = _SAMPLE_ROWS_PER_PIVOT * n_cells
    sample = passes.sample_rows(candidates, "candidate_id", n_sampled, n_candidates)
    pivots = Pivots(to_vector_matrix(sample["vector"], cosine=True), n_cells)
    pruning_factor = _calibrate_radius_factor(
        pivots, queries, candidates, k, recall, limits
    )
    indexed_candidates = materialize(_with_cells(candidates, pivots))
    assigned_queries = materialize(_with_cells(queries, pivots))

    tile_rows = limits.tile_values // dim
    first_pass = materialize(
        passes.search_cells(
            assigned_queries, indexed_candidates, k, tile_rows, cosine=True
        )
    )
    routed_queries = _route_queries_to_cells(
        passes.with_score_floors(assigned_queries, first_pass, k),
        pivots,
        pruning_factor,
    )
    second_pass = passes.search_cells(
        routed_queries, indexed_candidates, k, tile_rows, cosine=True
    )
    return passes.merge_hits(first_pass.unionByName(second_pass), k)


def _limit_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector; other duplicates can never be hits."""
    # Sorting by a hash first avoids almost all full-vector comparisons.
    hashed = candidates.withColumn("digest", xxhash64("vector"))
    return top_k_per_group(
        hashed, ["digest", "vector"], ["candidate_id"], k + 1
    ).select(candidates.columns)


def _with_cells(df: DataFrame, pivots: Pivots) -> DataFrame:
    @arrow_udf("int")
    def assign_cell(vector: pa.Array) -> pa.Array:
        return pa.array(pivots.cells(to_vector_matrix(vector, cosine=True)))

    return df.withColumn("cell", assign_cell("vector"))


def _route_queries_to_cells(
    queries: DataFrame, pivots: Pivots, pruning_factor: float
) -> DataFrame:
    """Emit one row per query and other cell that could hold a candidate meeting its score floor."""

    @arrow_udf("array<int>")
    def find_cells_in_radius(
        vector: pa.Array, floor: pa.Array, cell: pa.Array
    ) -> pa.Array:
        points = to_vector_matrix(vector, cosine=True)
        assigned_cells = to_numpy(cell)
        radius = pruning_factor * _cosine_to_distance(to_numpy(floor))
        cell_lists = []
        for rows in _row_slices(len(points)):
            in_radius = (
                pivots.margins(points[rows], assigned_cells[rows]) <= radius[rows, None]
            )
            np.put_along_axis(in_radius, assigned_cells[rows, None], False, axis=1)
            cell_lists.append(
                to_list_array(
                    in_radius.nonzero()[1].astype(np.int32), in_radius.sum(axis=1)
                )
            )
        return pa.concat_arrays(cell_lists)

    routed = queries.withColumn("cell", find_cells_in_radius("vector", "floor", "cell"))
    return materialize(routed).withColumn("cell", explode("cell"))


def _calibrate_radius_factor(
    pivots: Pivots,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float,
    limits: SearchLimits,
) -> float:
    """Return the fraction of the search radius that achieves ``recall`` on a sample of queries."""
    hits = (
        passes.probe_exact_hits(queries, candidates, k, limits, cosine=True)
        if recall < 1
        else None
    )
    if hits is None:
        return 1.0
    query_cells = pivots.cells(hits.queries)
    candidate_cells = pivots.cells(hits.candidates)
    required_radii = [
        np.take_along_axis(
            pivots.margins(hits.queries[rows], query_cells[rows]),
            candidate_cells[rows, None],
            axis=1,
        )
        for rows in _row_slices(len(query_cells))
    ]
    return passes.pruning_factor_for_recall(
        recall, np.concatenate(required_radii).ravel(), _cosine_to_distance(hits.floors)
    )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to Euclidean distances between unit vectors, rounded up to include ties."""
    return np.sqrt(2 - 2 * cosines + 1e-9)


def _row_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_STEP)
        for start in range(0, n_rows, _ROWS_PER_STEP)
    ]
