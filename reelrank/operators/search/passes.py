"""Distributed search passes that co-locate queries and candidates in Spark tasks of bounded size."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
)

from reelrank.functions.hashing import hash_bucket, hash_fraction
from reelrank.functions.matrices import to_numpy
from reelrank.operators.ranking import top_k_per_small_group
from reelrank.operators.search.block import (
    HITS_SCHEMA,
    NO_FLOOR,
    CandidateBlock,
    to_vector_matrix,
)
from reelrank.operators.skew import by_tile, lookup
from reelrank.session import local_table, partition_count

_SCORES_PER_TASK = 4_000_000_000
_TILES_PER_TASK = 4
_MIN_LANE_ROWS = 2048


@dataclass(frozen=True)
class SearchLimits:
    """Size limits for a search. They affect execution but do not change exact results."""

    # Maximum number of vector elements in a broadcast candidate block; 16 MiB of doubles.
    broadcast_values: int = 2**21
    # Candidate count up to which an exact cosine search is cheaper without a cell index.
    unindexed_rows: int = 2**16
    # The cosine cell count is cells_per_root * sqrt(n_candidates) / dim. High-dimensional vectors
    # cost more to shuffle to a cell, and more of them lie near a cell boundary.
    cells_per_root: float = 2.0
    # Number of vector elements on each side (queries and candidates) of one tile.
    tile_values: int = 2**20
    # Number of sample queries searched exactly to calibrate an approximate search.
    probes: int = 512


class ProbeHits(NamedTuple):
    """Exact hits for sample queries, one row per hit: both vectors and the query's score floor."""

    queries: np.ndarray
    candidates: np.ndarray
    floors: np.ndarray


def validate_search_params(k: int, recall: float) -> None:
    """Raise ``ValueError`` unless ``k`` is positive and ``recall`` is in (0, 1]."""
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            f"k must be positive and recall above 0 up to 1, not {k} and {recall}"
        )


def sample_rows(rows: DataFrame, id_column: str, size: int, total: int) -> pa.Table:
    """Sample at most ``size`` of the ``total`` rows deterministically, regardless of partitioning."""
    sample_key = hash_fraction(lit("sample"), id_column)
    return (
        rows.filter(sample_key * total < 2 * size + 64)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )


def search_broadcast(
    queries: DataFrame, block: CandidateBlock, k: int, pruning_factor: float = 1.0
) -> DataFrame:
    """Search one block for every query. The caller must check that it is small enough to broadcast.

    The block is captured in the function's closure, which Spark broadcasts once to each executor.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from block.search(batch, k, pruning_factor)

    return queries.mapInArrow(search_batches, HITS_SCHEMA)


def shortlists(
    queries: DataFrame, block: CandidateBlock, k: int, pruning_factor: float
) -> DataFrame:
    """Like ``search_broadcast``, but return one row per query, which is much cheaper to store."""

    def build_shortlists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            block.shortlists(batch, k, pruning_factor)
            for batch in batches
            if batch.num_rows
        )

    vector_type = queries.schema["vector"].dataType.simpleString()
    schema = f"query_id BIGINT, vector {vector_type}, best ARRAY<BIGINT>, floor DOUBLE"
    return queries.mapInArrow(build_shortlists, schema)


def listed_hits(shortlists_df: DataFrame, block: CandidateBlock) -> DataFrame:
    """Expand a block's ``shortlists`` into hits without repeating the search."""

    def expand_shortlists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from block.listed_hits(batch)

    return shortlists_df.select("query_id", "vector", "best").mapInArrow(
        expand_shortlists, HITS_SCHEMA
    )


def search_cells(
    routed_queries: DataFrame,
    indexed_candidates: DataFrame,
    k: int,
    tile_rows: int,
    cosine: bool = False,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Score each routed query against the candidates with the same ``cell``.

    To handle skew, a cell's candidates are hashed into blocks and its queries into buckets called
    lanes. Each (block, lane) pair forms a tile with at most about ``tile_rows`` rows per side,
    which returns up to ``k`` hits per query.
    """
    tile_plan, n_tasks = _plan_tiles(
        routed_queries, indexed_candidates, tile_rows, square=cosine
    )
    n_blocks = col("n_blocks")
    n_lanes = col("n_lanes")
    tile_id = (col("first_tile") + col("block") * n_lanes + col("lane")).cast("int")

    bucketed_candidates = indexed_candidates.join(tile_plan, "cell").withColumn(
        "block", hash_bucket(n_blocks, "candidate_id")
    )
    candidate_tiles = bucketed_candidates.withColumn(
        "lane", _explode_range(n_lanes)
    ).select(tile_id.alias("tile"), "candidate_id", "vector")
    query_tiles = routed_queries.join(tile_plan, "cell").withColumn(
        "lane", hash_bucket(n_lanes, "query_id")
    )
    query_tiles = query_tiles.withColumn("block", _explode_range(n_blocks))
    if excluded is not None:
        block_assignments = bucketed_candidates.select("candidate_id", "cell", "block")
        block_exclusions = lookup(excluded, (block_assignments, "candidate_id"))
        query_tiles = with_excluded(
            query_tiles, block_exclusions, ["query_id", "cell", "block"]
        )
    query_tiles = query_tiles.withColumn("tile", tile_id).drop(
        "block", "lane", *tile_plan.columns
    )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({})
        return pa.Table.from_batches(
            CandidateBlock(candidates, cosine).search(queries, k)
        )

    return (
        by_tile(query_tiles, n_tasks)
        .cogroup(by_tile(candidate_tiles, n_tasks))
        .applyInArrow(search_tile, HITS_SCHEMA)
    )


def with_excluded(queries: DataFrame, pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``excluded`` id lists. To bound list size, each key's ``pairs`` must be in one block."""
    exclusion_lists = pairs.groupBy(keys).agg(
        collect_set("candidate_id").alias("excluded")
    )
    # Use empty arrays: Spark takes quadratic time to convert consecutive null arrays to Arrow.
    excluded_or_empty = coalesce("excluded", array())
    return queries.join(exclusion_lists, keys, "left").withColumn(
        "excluded", excluded_or_empty
    )


def with_score_floors(queries: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, a lower bound on each query's k-th best score, derived from ``hits``."""
    floors = (
        hits.filter(col("position") == k)
        .groupBy("query_id")
        .agg(F.max("score").alias("floor"))
    )
    return queries.join(floors, "query_id", "left").fillna({"floor": NO_FLOOR})


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-block hits into the overall top ``k`` for each query."""
    return top_k_per_small_group(hits, ["query_id"], col("score"), "candidate_id", k)


def probe_exact_hits(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    limits: SearchLimits,
    cosine: bool = False,
) -> ProbeHits | None:
    """Find the exact hits for ``limits.probes`` sample queries in one scan of the candidates."""
    probes = sample_rows(queries, "query_id", limits.probes, queries.count()).sort_by(
        "query_id"
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from CandidateBlock(batch, cosine).search(probes, k)

    top_hits = merge_hits(candidates.mapInArrow(search_batches, HITS_SCHEMA), k)
    hits = candidates.join(broadcast(top_hits), "candidate_id").toArrow()
    if not hits.num_rows:
        return None
    probe_idx = np.searchsorted(
        to_numpy(probes["query_id"]), to_numpy(hits["query_id"])
    )
    floors = np.full(probes.num_rows, np.inf)
    np.minimum.at(floors, probe_idx, to_numpy(hits["score"]))
    return ProbeHits(
        to_vector_matrix(probes["vector"], cosine)[probe_idx],
        to_vector_matrix(hits["vector"], cosine),
        floors[probe_idx],
    )


def pruning_factor_for_recall(
    recall: float, required: np.ndarray, bounds: np.ndarray
) -> float:
    """Return the factor at which ``factor * bounds >= required`` for a ``recall`` share of hits."""
    ratios = required / np.maximum(bounds, 1e-300)
    return float(np.quantile(ratios.clip(1e-6, 1.0), recall, method="higher"))


def empty_hits(queries: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the hits schema."""
    return local_table(queries.sparkSession, [], HITS_SCHEMA)


def _plan_tiles(
    routed_queries: DataFrame,
    indexed_candidates: DataFrame,
    tile_rows: int,
    square: bool,
) -> tuple[DataFrame, int]:
    """Return each queried cell's block count, lane count and first tile id, plus the task count.

    A cell's candidates are replicated once per lane. With ``square``, lanes are not made smaller
    than the cell's candidate count just to create more tiles, which suits searches that already
    have many cells.
    """
    spark = routed_queries.sparkSession
    candidate_counts = indexed_candidates.groupBy("cell").agg(
        F.count("*").alias("n_members")
    )
    query_counts = routed_queries.groupBy("cell").agg(F.count("*").alias("n_visits"))
    # Safe to collect: one row per cell, bounded by the number of broadcast pivots or shells.
    cell_stats = (
        candidate_counts.join(query_counts, "cell").toArrow().sort_by("n_members")
    )
    n_candidates = to_numpy(cell_stats["n_members"])
    n_queries = to_numpy(cell_stats["n_visits"])
    n_tasks = partition_count(
        spark, n_candidates.astype(float) @ n_queries, _SCORES_PER_TASK
    )
    lane_rows = min(
        tile_rows, max(_MIN_LANE_ROWS, n_queries.sum() // (_TILES_PER_TASK * n_tasks))
    )
    if square:
        lane_rows = n_candidates.clip(lane_rows, tile_rows)
    n_blocks = -(-n_candidates // tile_rows)
    n_lanes = -(-n_queries // lane_rows)
    first_tile = np.cumsum(n_blocks * n_lanes) - n_blocks * n_lanes
    tile_plan = pa.table(
        {
            "cell": cell_stats["cell"],
            "n_blocks": n_blocks,
            "n_lanes": n_lanes,
            "first_tile": first_tile,
        }
    )
    return broadcast(spark.createDataFrame(tile_plan)), n_tasks


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
