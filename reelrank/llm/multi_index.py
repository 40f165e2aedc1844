"""Approximate maximum inner product search with an inverted multi-index.

As in Babenko and Lempitsky, "The Inverted Multi-Index" (2012), each half of a vector is quantized
independently, and a cell is a pair of centroids. A query probes cells from a heap in order of
summed distance, and the entries in those cells are reranked exactly. The number of cells to probe
is calibrated against brute force, so recall holds at any scale and cost depends on the data
distribution.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from reelrank.defaults import RECALL
from reelrank.functions.hashing import hash_fraction
from reelrank.functions.matrices import concat_ranges, lists_to_matrix, to_numpy
from reelrank.llm.tables import stored
from reelrank.llm.texts import from_byte_buffer, lengths_to_offsets
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.skew import HotKeys, spread
from reelrank.session import target_parallelism
from reelrank.sources.scratch import delete_materialized

NUM_NEIGHBORS = 20
ROWS_PER_CELL = 16
MAX_SAMPLE_ROWS = 500_000
CALIBRATION_QUERIES = 256

_SAMPLE_ROWS_PER_CENTROID = 64
_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 512
# A query is replicated to every tile it probes, so tiles grow with the index, up to 16 MiB.
_VALUES_PER_TILE = 2**21
_MIN_TILE_ROWS = 4096
_TILE_QUERIES = 8192
# The first pass probes this fraction of a query's cells to set a minimum score for later passes.
_FIRST_PASS_FRACTION = 1 / 32
_CANDIDATES_SCHEMA = "query_id BIGINT, vec_id BIGINT, cell BIGINT, score DOUBLE"

Codebooks = list[np.ndarray]


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: two codebooks and all ``entries`` with their assigned cell.

    Adjacent cells are grouped into tiles, the unit of work for a task. ``crowded`` tracks the
    skewed tiles.
    """

    codebooks: Codebooks
    entries: DataFrame
    tile_cells: int
    crowded: HotKeys

    @property
    def n_cells(self) -> int:
        """The number of cells, one per pair of centroids."""
        return math.prod(map(len, self.codebooks))


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``(vec_id, vector)``, dropping null ids and null, zero or non-finite vectors."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_rows = embeddings.filter(is_finite & exists(vector, lambda value: value != 0))
    return valid_rows.select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    ).dropna()


def build_index(
    vectors: DataFrame,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
    tile_rows: int | None = None,
) -> MultiIndex:
    """Build an index over the output of ``filter_valid_vectors``, zero-padding shorter vectors.

    Codebook size grows with the square root of the row count. Codebooks are fitted by k-means on a
    sample of 64 rows per centroid, capped at ``max_sample_rows``. ``tile_rows`` affects only
    performance.
    """
    n_rows, size = vectors.agg(count("*"), F.max(F.size("vector"))).first()
    n_rows, size = max(1, n_rows), max(2, size or 0)
    n_centroids = math.ceil(math.sqrt(n_rows / ROWS_PER_CELL))
    n_sampled = min(max_sample_rows, _SAMPLE_ROWS_PER_CENTROID * n_centroids)
    sample_hash = hash_fraction("vec_id", "vector")
    sample = (
        vectors.filter(sample_hash < 2 * n_sampled / n_rows)
        .orderBy(sample_hash)
        .limit(n_sampled)
        .toArrow()
    )
    halves = np.array_split(_to_padded_matrix(sample["vector"], size), 2, axis=1)
    codebooks = [_fit_kmeans(half, n_centroids) for half in halves]

    @arrow_udf("bigint")
    def assign_cells(batch: pa.Array) -> pa.Array:
        first_codes, second_codes = map(
            _assign_nearest_centroids,
            np.array_split(_to_padded_matrix(batch, size), 2, axis=1),
            codebooks,
        )
        return pa.array(first_codes * len(codebooks[1]) + second_codes)

    rows_per_task = max(
        _MIN_TILE_ROWS, n_rows // (2 * target_parallelism(vectors.sparkSession))
    )
    tile_rows = tile_rows or min(rows_per_task, math.ceil(_VALUES_PER_TILE / size))
    tile_cells = math.ceil(math.prod(map(len, codebooks)) * tile_rows / n_rows)
    row_id = monotonically_increasing_id()
    entries = vectors.withColumns({"cell": assign_cells("vector"), "serial": row_id})
    entries = stored(entries).withColumn("tile", expr(f"cell DIV {tile_cells}"))
    return MultiIndex(
        codebooks, entries, tile_cells, HotKeys(entries, "tile", 2 * tile_rows)
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int = NUM_NEIGHBORS,
    recall: float = RECALL,
) -> DataFrame:
    """Return the approximate top ``k`` entries per query as ``(query_id, rank, vec_id, score)``.

    ``queries`` must hold valid vectors. ``score`` is the exact inner product, with ties broken by
    the smaller ``vec_id``. Entries with the query's own id are excluded. A query keeps probing
    until it has ``k`` entries or has visited every cell. Queries are deduplicated by id, keeping
    the smallest vector; index entries are not deduplicated.
    """
    queries_by_id = queries.groupBy(col("vec_id").alias("query_id"))
    queries = stored(queries_by_id.agg(F.min("vector").alias("vector")))
    target_depth = estimate_cells_for_recall(index, queries, k, recall)
    pending = queries.withColumn("floor", lit(-math.inf))
    top_k = None
    probed_depth = 0
    depth = math.ceil(target_depth * _FIRST_PASS_FRACTION)
    while True:
        requests = stored(_build_probe_requests(index, pending, probed_depth, depth))
        candidates = _rerank(index, requests, k)
        top_k = stored(
            _top_k_per_query(
                (
                    candidates
                    if top_k is None
                    else candidates.union(top_k.drop("position"))
                ),
                k,
            )
        )
        delete_materialized(requests)
        min_scores = top_k.filter(col("position") == k).selectExpr(
            "query_id", "score AS floor"
        )
        pending = queries.join(min_scores, "query_id", "left")
        pending = pending if depth < target_depth else pending.filter("floor IS NULL")
        pending = stored(pending.fillna(-math.inf, "floor"))
        if depth >= index.n_cells or pending.isEmpty():
            return top_k.select(
                "query_id", col("position").alias("rank"), "vec_id", "score"
            )
        probed_depth = depth
        depth = target_depth if depth < target_depth else 4 * depth


def estimate_cells_for_recall(
    index: MultiIndex, queries: DataFrame, k: int, recall: float
) -> int:
    """Estimate how many cells to probe to reach ``recall``, by brute force on a query sample."""
    sample = stored(queries.orderBy(xxhash64("query_id")).limit(CALIBRATION_QUERIES))
    all_tiles = expr(
        f"explode(sequence(0L, {(index.n_cells - 1) // index.tile_cells}))"
    )
    requests = spread(sample, ["query_id"]).withColumns(
        {"floor": lit(-math.inf), "cells": lit(b""), "tile": all_tiles}
    )
    ground_truth = (
        _top_k_per_query(_rerank(index, requests, k), k)
        .groupBy("query_id")
        .agg(collect_list("cell"))
    )
    depths = []
    for _, cells, vector in ground_truth.join(sample, "query_id").collect():
        first_dists, second_dists = _compute_centroid_distances(
            index.codebooks, np.array(vector)
        )
        rows, columns = np.divmod(cells, len(second_dists))
        thresholds = (first_dists[rows] + second_dists[columns])[:, None] - first_dists
        n_closer = np.searchsorted(
            np.sort(second_dists), thresholds + 1e-12 * np.abs(thresholds), side="right"
        )
        depths.extend(n_closer.sum(axis=1))
    return max(1, int(np.quantile(depths or [1], recall, method="higher")))


def iter_cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield all cells in ascending order of ``first_dists[i] + second_dists[j]``.

    Only the frontier is kept in the heap.
    """
    rows = np.argsort(first_dists)
    columns = np.argsort(second_dists)
    first_dists = first_dists[rows].tolist()
    second_dists = second_dists[columns].tolist()
    rows = (rows * len(second_dists)).tolist()
    columns = columns.tolist()
    heap = [(first_dists[0] + second_dists[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] + columns[j]
        if j + 1 < len(second_dists):
            heapq.heappush(heap, (first_dists[i] + second_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first_dists):
            heapq.heappush(heap, (first_dists[i + 1] + second_dists[0], i + 1, 0))


def _compute_centroid_distances(
    codebooks: Codebooks, query: np.ndarray
) -> list[np.ndarray]:
    """Return the negated inner product of each half of the query with each of its centroids.

    Up to a constant, this is half the squared distance to centroids augmented to a common norm.
    """
    size = sum(codebook.shape[1] for codebook in codebooks)
    halves = np.array_split(np.concatenate([query, np.zeros(size)])[:size], 2)
    return [-codebook @ half for codebook, half in zip(codebooks, halves)]


def _build_probe_requests(
    index: MultiIndex, queries: DataFrame, start: int, end: int
) -> DataFrame:
    """Return a row per query and ``tile``, with a bitmap of ``cells`` ranked in ``[start, end)``."""
    codebooks = index.codebooks
    tile_cells = index.tile_cells

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, vector in enumerate(to_numpy(batch["vector"])):
                ranked_cells = iter_cells_by_distance(
                    *_compute_centroid_distances(codebooks, vector)
                )
                cells = np.fromiter(islice(ranked_cells, start, end), np.int64)
                tiles, bitmaps = _build_cell_bitmaps(cells, tile_cells)
                replicas = batch.take(np.full(len(tiles), row)).append_column(
                    "tile", pa.array(tiles)
                )
                yield replicas.append_column("cells", bitmaps)

    query_rows = spread(queries.select("query_id", "vector", "floor"), ["query_id"])
    return query_rows.mapInArrow(
        route_to_tiles, f"{query_rows.schema.toDDL()}, tile BIGINT, cells BINARY"
    )


def _build_cell_bitmaps(
    cells: np.ndarray, tile_cells: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the tiles that contain ``cells`` and, for each tile, a bitmap with one bit per cell."""
    tiles, rows = np.unique(cells // tile_cells, return_inverse=True)
    mask = np.zeros((len(tiles), tile_cells), bool)
    mask[rows, cells % tile_cells] = True
    bitmaps = np.packbits(mask, axis=1)
    return tiles, from_byte_buffer(
        bitmaps, bitmaps.shape[1] * np.arange(len(tiles) + 1)
    )


def _rerank(index: MultiIndex, requests: DataFrame, k: int) -> DataFrame:
    """Score candidates exactly per tile, splitting tiles that are skewed in entries or requests."""
    partition_key = struct(*index.crowded.join_keys).alias("part")
    entries = index.crowded.split(index.entries, "serial").select(
        partition_key, "vec_id", "cell", "vector"
    )
    requests = index.crowded.replicate(requests)[
        partition_key, "query_id", "vector", "floor", "cells"
    ]
    hot_keys = HotKeys(requests, "part", _TILE_QUERIES)
    grouped_requests, grouped_entries = (
        spread(df.toDF(*df.columns), hot_keys.join_keys).groupBy(hot_keys.join_keys)
        for df in (hot_keys.split(requests, "query_id"), hot_keys.replicate(entries))
    )
    size = sum(codebook.shape[1] for codebook in index.codebooks)
    layout = size, index.tile_cells
    return grouped_requests.cogroup(grouped_entries).applyInArrow(
        lambda left, right: _rerank_tile(left, right, *layout, k), _CANDIDATES_SCHEMA
    )


def _rerank_tile(
    requests: pa.Table, entries: pa.Table, size: int, tile_cells: int, k: int
) -> pa.Table:
    """Return each request's top ``k`` entries in its cells, or in all cells if it selects none."""
    entries = entries.sort_by("cell")
    cells = to_numpy(entries["cell"])
    vec_ids = to_numpy(entries["vec_id"])
    vectors = _to_padded_matrix(entries["vector"], size)
    top_rows = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    request_columns = [
        to_numpy(requests[name]) for name in ("query_id", "floor", "cells")
    ]
    cell_counts = np.bincount(cells % tile_cells, minlength=tile_cells)
    offsets = lengths_to_offsets(cell_counts)
    for query, query_id, min_score, bitmap in zip(
        _to_padded_matrix(requests["vector"], size), *request_columns
    ):
        probe_cells = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        rows = (
            concat_ranges(offsets[probe_cells], cell_counts[probe_cells])
            if len(probe_cells)
            else np.arange(len(vec_ids))
        )
        rows = rows[vec_ids[rows] != query_id]
        # Unlike a BLAS product, einsum sums every row in the same order, so equal vectors tie.
        products = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        is_candidate = products >= (
            max(min_score, np.partition(products, -k)[-k])
            if len(rows) > k
            else min_score
        )
        order = np.lexsort([vec_ids[rows[is_candidate]], -products[is_candidate]])[:k]
        top_rows.append(rows[is_candidate][order])
        scores.append(products[is_candidate][order])
    rows = np.concatenate(top_rows)
    return pa.table(
        {
            "query_id": request_columns[0].repeat(
                np.array(list(map(len, top_rows[1:])), np.int64)
            ),
            "vec_id": vec_ids[rows],
            "cell": cells[rows],
            "score": np.concatenate(scores),
        }
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Convert vectors to a matrix of ``size`` columns, zero-padding or truncating as needed.

    Truncation does not change inner products, as the extra values would be multiplied by zero.
    """
    if not len(vectors):
        return np.empty((0, size))
    return np.nan_to_num(
        lists_to_matrix(pc.list_slice(vectors, 0, size, return_fixed_size_list=True))
    )


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized with the first distinct points of the shuffled input."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:n_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
