"""Alternating least squares (ALS) steps over ratings that are packed and cached by user block.

Each user block receives its movies' factors, solves for its users, and sends a message to each
movie block. For a movie with many raters in the block, the message holds partial normal-equation
sums, which also splits hot movies across all blocks. For other movies it holds the raters' factors,
which are smaller than the sums and are sent once per movie block. All arithmetic uses doubles.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, explode

from reelrank.functions.hashing import hash_bucket
from reelrank.functions.matrices import (
    flatten,
    from_bytes,
    matrix_to_lists,
    serialize_arrays,
    to_list_array,
    lists_to_matrix,
    to_numpy,
)
from reelrank.model import AlsParams
from reelrank.operators.ratings import cached
from reelrank.schemas import PAIR_COLUMNS, TRIPLE_COLUMNS

# Each extra block replicates more of the other side's factors, so the default counts are exceeded
# only to fit in memory. A task holds one user block's ratings or one movie block's sums.
_USER_BLOCKS, _MAX_BLOCK_RATINGS = 8, 20_000_000
_MOVIE_BLOCKS, _MAX_BLOCK_SUMS = 3, 2**26
# Above this many raters in a block, a movie's sums are cheaper to shuffle than its raters' factors.
_FEW_RATERS = 24
_IDS_AT_ONCE, _CELLS_AT_ONCE = 2**13, 2**17


class _Cells(NamedTuple):
    """Sparse rating matrix entries: user index, movie index, rating count and rating sum."""

    user: np.ndarray
    movie: np.ndarray
    n: np.ndarray
    total: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Cells":
        return _Cells(*(column[indexer] for column in self))


@dataclass(frozen=True)
class UserBlocks:
    """Packed ratings: ``tiles`` has a row per (user block, movie block), partitioned by user block.

    Each step takes its fixed movie factors as ``copies``: ``(user_block, item_id, features)``.
    """

    tiles: DataFrame
    n_user_blocks: int
    n_movie_blocks: int
    n_ratings: int
    squares: float
    params: AlsParams

    def first_copies(self, item_factors: DataFrame) -> DataFrame:
        """Replicate initial factors to the user blocks that need them. Missing ones count as 0."""
        block_items = self.tiles.select(
            "user_block", explode("item_ids").alias("item_id")
        )
        features = F.slice("features", 1, self.params.rank).alias("features")
        return block_items.join(
            item_factors.select("item_id", features).hint("merge"), "item_id"
        )

    def next_copies(self, movies: DataFrame) -> DataFrame:
        """Replicate the factors from ``solve_movies`` to the user blocks that need them."""
        return movies.select(
            explode("user_blocks").alias("user_block"), "item_id", "features"
        )

    def solve_users(self, copies: DataFrame) -> DataFrame:
        """Solve for ``(user_id, features)`` with the movie factors held fixed."""
        return self._per_block(
            _build_user_factor_table, copies, "user_id BIGINT, features ARRAY<DOUBLE>"
        )

    def solve_movies(self, copies: DataFrame) -> DataFrame:
        """Solve for the movie factors, given the user factors that ``solve_users`` would return."""
        params = self.params
        schema = "movie_block INT, user_block INT, rare BINARY, numbers BINARY"
        messages = self._per_block(_shares, copies, schema)
        return messages.repartitionById(self.n_movie_blocks, "movie_block").mapInArrow(
            lambda batches: _solve_movie_factors(batches, params),
            "item_id BIGINT, features ARRAY<DOUBLE>, user_blocks ARRAY<INT>, explained DOUBLE",
        )

    def training_error(self, movies: DataFrame) -> float | None:
        """Compute training RMSE from the ``solve_movies`` output without rescanning the ratings."""
        if not self.n_ratings:
            return None
        squared_errors = self.squares - movies.agg(F.sum("explained")).first()[0]
        return math.sqrt(max(squared_errors / self.n_ratings, 0.0))

    def _per_block(self, func: Callable, copies: DataFrame, schema: str) -> DataFrame:
        params = self.params
        # New attribute ids allow two DataFrames with shared lineage to be cogrouped.
        copies = copies.toDF(*copies.columns).repartitionById(
            self.n_user_blocks, "user_block"
        )
        cogrouped = self.tiles.groupBy("user_block").cogroup(
            copies.groupBy("user_block")
        )
        return cogrouped.applyInArrow(
            lambda tiles, movies: func(tiles, movies, params), schema
        )


@contextmanager
def user_blocks(ratings: DataFrame, params: AlsParams) -> Iterator[UserBlocks]:
    """Pack the ratings into tiles and cache them for the duration of a ``with`` block."""
    df = ratings.selectExpr(
        "bigint(user_id)", "bigint(item_id)", "double(rating)"
    ).toDF(*TRIPLE_COLUMNS)
    df = df.dropna()
    n_ratings, sum_of_squares, n_movies = df.agg(
        count("*"), F.sum(df.rating * df.rating), approx_count_distinct("item_id", 0.02)
    ).first()
    n_user_blocks = max(_USER_BLOCKS, math.ceil(n_ratings / _MAX_BLOCK_RATINGS))
    n_movie_blocks = movie_block_count(n_movies, params)
    tile_offset = hash_bucket(n_user_blocks, "user_id") * n_movie_blocks
    tiles = (
        df.mapInArrow(
            _pre_aggregate_pairs,
            "user_id BIGINT, item_id BIGINT, n BIGINT, total DOUBLE",
        )
        .withColumn("tile", tile_offset + hash_bucket(n_movie_blocks, "item_id"))
        .repartitionById(n_user_blocks * n_movie_blocks, "tile")
        .mapInArrow(
            lambda batches: _pack_tile(batches, n_movie_blocks),
            "user_block INT, movie_block INT, item_ids ARRAY<BIGINT>, cells BINARY, rare BINARY",
        )
        .repartitionById(n_user_blocks, "user_block")
        .sortWithinPartitions("user_block")
    )
    with cached(tiles):
        # Populate the cache so that the planner knows its partitioning and adds no shuffle.
        tiles.count()
        yield UserBlocks(
            tiles, n_user_blocks, n_movie_blocks, n_ratings, sum_of_squares, params
        )


def movie_block_count(
    n_movies: int, params: AlsParams, min_blocks: int | None = None
) -> int:
    """Return the movie block count: the minimum, or more so each block's sums fit in one task."""
    return max(
        min_blocks or _MOVIE_BLOCKS,
        math.ceil(n_movies * normal_equation_size(params) / _MAX_BLOCK_SUMS),
    )


def _pre_aggregate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate duplicate user-movie pairs within each Arrow batch to reduce the shuffle size."""
    for batch in batches:
        grouped = pa.table(batch).group_by(list(PAIR_COLUMNS), use_threads=False)
        cells = grouped.aggregate([("rating", "count"), ("rating", "sum")])
        yield from cells.rename_columns(
            {"rating_count": "n", "rating_sum": "total"}
        ).to_batches()


def _pack_tile(
    batches: Iterator[pa.RecordBatch], n_movie_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's cells into one row, sorted by user, with a copy of the ``rare`` subset."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    user_block, movie_block = divmod(table["tile"][0].as_py(), n_movie_blocks)
    (user_ids, user_idx), (item_ids, movie_idx) = (
        numbered(to_numpy(table[key])) for key in PAIR_COLUMNS
    )
    counts, totals = (
        _downcast_if_lossless(to_numpy(table[name])) for name in ("n", "total")
    )
    cells = _Cells(user_idx, movie_idx, counts, totals).take(np.argsort(user_idx))
    is_popular = np.bincount(movie_idx) > _FEW_RATERS
    rare_cells = cells.take(~is_popular[cells.movie])
    rare_raters, rare_rater_idx = numbered(rare_cells.user)
    yield pa.record_batch(
        {
            "user_block": pa.array([user_block], pa.int32()),
            "movie_block": pa.array([movie_block], pa.int32()),
            "item_ids": matrix_to_lists(item_ids[None]),
            "cells": [serialize_arrays(user_ids, is_popular, rare_raters, *cells)],
            "rare": [
                serialize_arrays(
                    item_ids, is_popular, *rare_cells._replace(user=rare_rater_idx)
                )
            ],
        }
    )


def _build_user_factor_table(
    tiles: pa.Table, copies: pa.Table, params: AlsParams
) -> pa.Table:
    user_ids, user_factors = _solve_user_factors(tiles, copies, params)
    return pa.table({"user_id": user_ids, "features": matrix_to_lists(user_factors)})


def _solve_user_factors(
    tiles: pa.Table, copies: pa.Table, params: AlsParams
) -> tuple[np.ndarray, np.ndarray]:
    """Solve one user block and return its sorted user ids and their factors."""
    item_ids, n_movies = flatten(tiles["item_ids"])
    item_factors = np.zeros((len(item_ids), params.rank))
    if copies.num_rows:
        item_idx = to_numpy(pc.index_in(copies["item_id"], pa.array(item_ids)))
        item_factors[item_idx] = lists_to_matrix(copies["features"])
    unpacked = [
        (ids, _Cells(*cells)) for ids, _, _, *cells in map(from_bytes, tiles["cells"])
    ]
    user_ids = np.unique(np.concatenate([ids for ids, _ in unpacked]))
    user_indices = [
        np.searchsorted(user_ids, ids)[cells.user] for ids, cells in unpacked
    ]
    user_factors = np.empty((len(user_ids), params.rank))
    for chunk in iter_slices(len(user_ids), _IDS_AT_ONCE):
        sums = np.zeros((normal_equation_size(params), chunk.stop - chunk.start))
        for (_, cells), user_idx, factors in zip(
            unpacked, user_indices, np.split(item_factors, n_movies.cumsum())
        ):
            cell_range = slice(*np.searchsorted(user_idx, [chunk.start, chunk.stop]))
            chunk_cells = cells.take(cell_range)
            _accumulate_normal_equations(
                sums,
                user_idx[cell_range] - chunk.start,
                factors[chunk_cells.movie],
                chunk_cells,
            )
        user_factors[chunk], _ = solve_normal_equations(sums, params)
    return user_ids, user_factors


def _shares(tiles: pa.Table, copies: pa.Table, params: AlsParams) -> pa.Table:
    """Build each tile's message: partial sums for popular movies, rater factors for rare ones."""
    user_ids, user_factors = _solve_user_factors(tiles, copies, params)
    payloads = []
    for ids, is_popular, rare_raters, *columns in map(from_bytes, tiles["cells"]):
        cells = _Cells(*columns)
        factors = user_factors[np.searchsorted(user_ids, ids)]
        sums = np.zeros((normal_equation_size(params), is_popular.sum()))
        popular_idx = is_popular.cumsum() - 1
        for chunk in iter_slices(len(cells.n), _CELLS_AT_ONCE):
            popular_cells = cells.take(chunk).take(is_popular[cells.movie[chunk]])
            _accumulate_normal_equations(
                sums,
                popular_idx[popular_cells.movie],
                factors[popular_cells.user],
                popular_cells,
            )
        payloads.append(serialize_arrays(sums.ravel(), factors[rare_raters].ravel()))
    return tiles.select(["movie_block", "user_block", "rare"]).append_column(
        "numbers", [payloads]
    )


def _solve_movie_factors(
    batches: Iterator[pa.RecordBatch], params: AlsParams
) -> Iterator[pa.RecordBatch]:
    """Incrementally aggregate a movie block's messages, then solve for its movie factors."""
    item_ids, sums = np.empty(0, np.int64), [np.empty(0)] * normal_equation_size(params)
    ids_by_block: dict[int, np.ndarray] = {}
    for batch in batches:
        for user_block, rare, payload in zip(
            batch["user_block"], batch["rare"], batch["numbers"]
        ):
            ids, is_popular, *columns = from_bytes(rare)
            cells, (partial_sums, factors) = _Cells(*columns), from_bytes(payload)
            ids_by_block[user_block.as_py()] = ids
            item_ids, inverse = np.unique(
                np.concatenate([ids, item_ids]), return_inverse=True
            )
            incoming_idx, existing_idx = np.split(inverse, [len(ids)])
            popular_idx = incoming_idx[is_popular]
            for term, values in enumerate(
                partial_sums.reshape(len(sums), len(popular_idx))
            ):
                previous_sums, sums[term] = sums[term], np.zeros(len(item_ids))
                sums[term][existing_idx] = previous_sums
                sums[term][popular_idx] += values
            _accumulate_normal_equations(
                sums,
                incoming_idx[cells.movie],
                factors.reshape(-1, params.rank)[cells.user],
                cells,
            )
    if not ids_by_block:
        return
    movie_idx = np.concatenate(
        [np.searchsorted(item_ids, ids) for ids in ids_by_block.values()]
    )
    block_ids = np.repeat(
        np.int32(list(ids_by_block)), [len(ids) for ids in ids_by_block.values()]
    )
    block_ids = to_list_array(
        block_ids[np.argsort(movie_idx, kind="stable")], np.bincount(movie_idx)
    )
    for chunk in iter_slices(len(item_ids), _IDS_AT_ONCE):
        factors, explained = solve_normal_equations(
            np.array([term[chunk] for term in sums]), params
        )
        yield pa.record_batch(
            {
                "item_id": item_ids[chunk],
                "features": matrix_to_lists(factors),
                "user_blocks": block_ids[chunk],
                "explained": explained,
            }
        )


def normal_equation_size(params: AlsParams) -> int:
    """Return the number of terms stored for one id's normal equations."""
    return 1 + params.rank + params.rank * (params.rank + 1) // 2


def _accumulate_normal_equations(
    sums: np.ndarray | list[np.ndarray],
    group_idx: np.ndarray,
    factors: np.ndarray,
    cells: _Cells,
) -> None:
    """Add cells in place to each group's count, right-hand side and Gram matrix upper triangle."""
    x = np.ascontiguousarray(factors.T)
    weighted = x * cells.n
    gram_operands = [(weighted[i], x[j]) for i, j in zip(*np.triu_indices(len(x)))]
    operands = [
        (cells.n, 1),
        *((coordinate, cells.total) for coordinate in x),
        *gram_operands,
    ]
    for term, (left, right) in zip(sums, operands):
        term += np.bincount(group_idx, left * right, len(term))


def solve_normal_equations(
    sums: np.ndarray, params: AlsParams
) -> tuple[np.ndarray, np.ndarray]:
    """Solve each column of ``sums``, returning the factors and their reduction in squared error."""
    rank = params.rank
    penalty = params.reg_param * sums[0]
    rhs = sums[1 : rank + 1].T
    gram_terms = sums[rank + 1 :]
    lhs = np.empty((len(penalty), rank, rank))
    row_idx, col_idx = np.triu_indices(rank)
    lhs[:, row_idx, col_idx] = lhs[:, col_idx, row_idx] = gram_terms.T
    lhs[:, range(rank), range(rank)] += penalty[:, None]
    factors = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
    return factors, (factors * (rhs + penalty[:, None] * factors)).sum(axis=1)


def numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the index of each input id among them."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    return unique_ids, inverse.astype(np.int32)


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Cast the values to float32 if that loses no precision."""
    downcast = values.astype(np.float32)
    return downcast if (downcast == values).all() else values


def iter_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``chunk_size`` elements that cover ``length``."""
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )
