"""Item-item co-occurrence similarity: the top k of each row of the sparse product ``A'A``.

Each user's movies are shuffled as packed arrays (baskets), never as movie pairs. A task receives
the baskets of the raters of a subset of movies, counts co-occurrences in NumPy, and returns only
each movie's top neighbors. Movies are indexed by ascending rater count, so one 32-bit ``code`` in a
basket identifies both the movie and its rater count. Two kinds of skew are handled separately,
without approximation:

* A movie whose raters' baskets are too large for one task is marked ``shared``: its raters are
  split across many tasks, and Spark sums the partial counts.
* The most active users would make nearly all movies co-occur. Each is assigned a bit in a per-movie
  ``mask`` instead, and their contribution to an overlap is the popcount of the two masks' bitwise
  AND. Among movies with the same mask, one that co-occurs only through these users can reach a top
  k only if it is one of the ``k + 1`` with the fewest raters, so only those stay in their baskets.

A movie that is shared, or has a very active rater, is first compared with a few likely neighbors to
get a similarity lower bound (``floor``). An overlap cannot exceed the smaller rater count, so
candidates with far more or far fewer raters can then be pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from reelrank.defaults import TOP_N, MIN_RATINGS
from reelrank.functions.hashing import hash_bucket
from reelrank.functions.matrices import flatten, concat_ranges, to_numpy
from reelrank.functions.ties import top_k_indices
from reelrank.operators.ranking import top_k_per_large_group, numbered, top_k_per_group
from reelrank.operators.ratings import rating_pairs
from reelrank.operators.skew import by_tile, lookup, prefilter_by_keys
from reelrank.session import partition_count
from reelrank.sources.scratch import materialize

_MASK_BITS = 63
_LISTS_PER_BATCH = 1000
# Tile output schema, one row per movie pair: the geometric mean of the two rater counts (size), the
# overlap from the bitmasks (n_masked), and the overlap counted in this tile's baskets (n_met).
_COUNT_COLUMN_TYPES = {
    "code": "INT",
    "other_code": "INT",
    "size": "DOUBLE",
    "n_masked": "BIGINT",
    "n_met": "BIGINT",
}


@dataclass(frozen=True)
class OverlapLimits:
    """Per-task size limits. They affect how the work is partitioned, not the result."""

    # Movies per basket; a user with more is split into several baskets or assigned a mask bit.
    basket_movies: int = 2048
    # Basket entries scanned per tile; a movie that needs over 1/16 of this is split across tiles.
    tile_work: int = 64_000_000


def find_co_rated_movies(
    ratings: DataFrame,
    k: int = TOP_N,
    min_raters: int = MIN_RATINGS,
    limits: OverlapLimits = OverlapLimits(),
) -> DataFrame:
    """Return each movie's top ``k`` neighbors by cosine similarity of their rater sets.

    The similarity is the number of common raters divided by the geometric mean of the rater counts.
    Only movies with at least ``min_raters`` distinct raters are included; all their raters count.
    """
    pairs = materialize(rating_pairs(ratings).distinct())
    user_pairs = lookup(pairs, (_compute_user_stats(pairs, k, limits), "user_id"))
    movies = materialize(_compute_movie_stats(user_pairs, k, min_raters, limits))
    movies = numbered(
        _add_similarity_lower_bounds(movies, pairs, k), "n_raters", "item_id"
    )
    movies = movies.withColumn("code", expr("int(number)")).drop("number")
    rater_counts = _RaterCountIndex(movies)
    total_work = movies.agg(F.sum("work")).first()[0] or 0
    n_tiles = partition_count(ratings.sparkSession, total_work, limits.tile_work)

    basket_id = hash_bucket(col("n_pieces"), lit("piece"), "item_id")
    entries = (
        lookup(
            user_pairs, (movies.drop("n_raters", "work", "has_busy_rater"), "item_id")
        )
        .withColumn("piece", basket_id)
        .repartition("user_id", "piece")
    )

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        has_all_raters = tile["tile"][0].as_py() < n_tiles
        movie_counts = _count_cooccurrences(
            tile, rater_counts, k if has_all_raters else None
        )
        for chunk in batched(movie_counts, _LISTS_PER_BATCH if has_all_raters else 1):
            yield pa.record_batch(
                [np.concatenate(parts) for parts in zip(*chunk)],
                list(_COUNT_COLUMN_TYPES),
            )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in _COUNT_COLUMN_TYPES.items())
    counts = by_tile(_build_tiles(entries, n_tiles), n_tiles).applyInArrow(
        count_tile, schema
    )
    overlaps = (
        counts.groupBy("code", "other_code", "size", "n_masked")
        .agg((F.sum("n_met") + col("n_masked")).alias("n_common"))
        .withColumn("similarity", col("n_common") / col("size"))
    )
    ids = movies.select("code", "item_id")
    other_ids = ids.toDF("other_code", "other_item_id")
    overlaps = lookup(overlaps, (ids, "code"), (other_ids, "other_code"), costly=True)
    overlaps = overlaps.select("item_id", "other_item_id", "n_common", "similarity")
    top_k = top_k_per_large_group(
        overlaps, ["item_id"], col("similarity"), "other_item_id", k
    )
    return top_k.select(
        "item_id", "position", "other_item_id", "n_common", "similarity"
    )


def _compute_user_stats(pairs: DataFrame, k: int, limits: OverlapLimits) -> DataFrame:
    """Compute each user's mask ``bit`` (0 if none), basket count and total basket size bound."""
    degrees = materialize(pairs.groupBy("user_id").agg(count("*").alias("degree")))
    degree = col("degree")
    hot_users = degrees.filter(degree > limits.basket_movies).orderBy(
        degree.desc(), "user_id"
    )
    masked_ids = [row.user_id for row in hot_users.take(_MASK_BITS)]
    index = array_position(lit(masked_ids).cast("array<bigint>"), col("user_id"))
    bits = lit([0, *(1 << bit for bit in range(len(masked_ids)))]).cast("array<bigint>")
    max_size = float((k + 1) << len(masked_ids))
    return degrees.select(
        "user_id",
        bits[index].alias("bit"),
        ceil(degree / limits.basket_movies).alias("n_pieces"),
        when(index > 0, least(degree, lit(max_size)))
        .otherwise(degree)
        .alias("basket_size"),
    )


def _compute_movie_stats(
    user_pairs: DataFrame, k: int, min_raters: int, limits: OverlapLimits
) -> DataFrame:
    """Compute the rater count, bitmask and estimated work for each movie with enough raters."""
    movies = user_pairs.groupBy("item_id").agg(
        count("*").alias("n_raters"),
        bit_or("bit").alias("mask"),
        F.sum("basket_size").alias("work"),
        bool_or(col("n_pieces") > 1).alias("has_busy_rater"),
    )
    movies = movies.filter(col("n_raters") >= min_raters)
    least_rated = top_k_per_group(
        movies.filter("mask != 0"), ["mask"], ["n_raters", "item_id"], k + 1
    )
    return movies.join(
        least_rated.select("item_id", "position"), "item_id", "left"
    ).select(
        *movies.columns,
        col("position").isNotNull().alias("in_all_baskets"),
        (col("work") > limits.tile_work / 16).alias("shared"),
    )


def _add_similarity_lower_bounds(
    movies: DataFrame, pairs: DataFrame, k: int
) -> DataFrame:
    """Add ``floor``, a lower bound on the similarity of each movie's ``k``-th nearest neighbor.

    The bound comes from anchor movies: the most rated ones and those with the most active raters.
    It is 0 where no bound is found or the movie is too cheap to be worth pruning.
    """
    skewed = movies.filter("shared OR has_busy_rater")
    if skewed.isEmpty():
        return movies.withColumn("floor", lit(0.0))
    top_movies = [
        movies.orderBy(desc(metric), "item_id").limit(k + 1)
        for metric in (col("n_raters"), col("work") / col("n_raters"))
    ]
    anchors = DataFrame.union(*top_movies).selectExpr(
        "item_id", "struct(item_id, n_raters) AS anchor"
    )
    user_anchors = pairs.join(broadcast(anchors.distinct()), "item_id").groupBy(
        "user_id"
    )
    user_anchors = materialize(
        user_anchors.agg(collect_list("anchor").alias("anchors"))
    )
    co_rated = lookup(
        prefilter_by_keys(pairs, skewed, "item_id"), (user_anchors, "user_id")
    )
    co_rated = co_rated.selectExpr("item_id", "inline(anchors) AS (other, size)")
    counts = (
        co_rated.filter("item_id != other")
        .groupBy(co_rated.columns)
        .count()
        .join(skewed, "item_id")
    )
    scored = counts.selectExpr("item_id", "count / sqrt(1D * size * n_raters) AS floor")
    bounds = top_k_per_group(scored, ["item_id"], [desc("floor")], k).filter(
        f"position = {k}"
    )
    with_bounds = movies.join(bounds.drop("position"), "item_id", "left")
    return materialize(with_bounds.fillna({"floor": 0.0}))


def _build_tiles(entries: DataFrame, n_tiles: int) -> DataFrame:
    """Pair subsets of each user's movies with each of that user's baskets, and assign tiles.

    Tiles below ``n_tiles`` hold all raters of their movies; the rest hold subsets of the raters of
    ``shared`` movies.
    """
    # A movie that stays in every basket is fully counted there; zero its mask to avoid overcounting.
    candidates = entries.filter("bit = 0 OR in_all_baskets").withColumn(
        "mask", when(col("in_all_baskets"), 0).otherwise(col("mask"))
    )
    baskets = candidates.groupBy("user_id", "piece").agg(*_packed("partner"))

    own_tile = when(~col("shared"), hash_bucket(n_tiles, "item_id")).alias("own_tile")
    query_movies = entries.groupBy(
        "user_id", col("piece").alias("own_piece"), own_tile
    ).agg(*_packed("movie", "floor"))
    tile = coalesce(
        "own_tile", n_tiles + hash_bucket(n_tiles, "user_id", "own_piece", "piece")
    )
    tiled = query_movies.join(baskets, "user_id").withColumn("tile", tile)
    return tiled.drop("user_id", "own_piece", "own_tile", "piece")


def _packed(prefix: str, *extra_cols: str) -> list[Column]:
    """Collect a bounded group of movies into parallel arrays sorted by code.

    The masks array is empty if all masks are 0.
    """
    movies = sort_array(collect_list(struct("code", "mask", *extra_cols)))
    # Use an empty array, not null: Spark takes quadratic time to convert a run of null arrays to
    # Arrow.
    masks = when(bit_or("mask") != 0, movies["mask"]).otherwise(array())
    return [
        movies["code"].alias(f"{prefix}_codes"),
        masks.alias(f"{prefix}_masks"),
        *[movies[name].alias(name) for name in extra_cols],
    ]


class _RaterCountIndex:
    """Maps between movie codes and rater counts by storing the first code for each count.

    The index stays small: n ratings allow at most about sqrt(2n) distinct counts.
    """

    def __init__(self, movies: DataFrame) -> None:
        boundaries = (
            movies.groupBy("n_raters").agg(F.min("code")).toArrow().sort_by("n_raters")
        )
        self._sizes, first_codes = map(to_numpy, boundaries.columns)
        self._firsts = np.append(first_codes, np.iinfo(np.int32).max)

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Return the rater count for each movie code."""
        return self._sizes[self._firsts.searchsorted(codes, side="right") - 1].astype(
            float
        )

    def codes_between(self, lower: float, upper: float) -> np.ndarray:
        """Return the half-open code range of the movies with ``lower`` to ``upper`` raters."""
        indices = [
            self._sizes.searchsorted(lower),
            self._sizes.searchsorted(upper, side="right"),
        ]
        return self._firsts[indices]


class _PackedMovies:
    """A tile's packed arrays for one column prefix: flattened ``codes``, row offsets and masks."""

    def __init__(self, tile: pa.Table, prefix: str) -> None:
        self.codes, self.lengths = flatten(tile[f"{prefix}_codes"])
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        masks, n_masks = flatten(tile[f"{prefix}_masks"])
        masked_codes = self.codes[np.repeat(n_masks > 0, self.lengths)]
        self._masked, indices = np.unique(masked_codes[masks != 0], return_index=True)
        self._masks = masks[masks != 0][indices]

    def masks(self, codes: np.ndarray) -> np.ndarray:
        """Return the bitmask for each movie code, or 0 if it has none."""
        if not len(self._masked):
            return np.zeros_like(codes, np.int64)
        indices = self._masked.searchsorted(codes).clip(max=len(self._masked) - 1)
        return self._masks[indices] * (self._masked[indices] == codes)

    def first_from(self, rows: np.ndarray, code: int) -> np.ndarray:
        """Binary search each row for the offset in ``codes`` of its first value >= ``code``."""
        low, high = self.starts[rows], self.ends[rows]
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            below = self.codes[middle] < code
            low[active[below]], high[active[~below]] = middle[below] + 1, middle[~below]
        return low


def _count_cooccurrences(
    tile: pa.Table, rater_counts: _RaterCountIndex, k: int | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield co-occurrence counts for each movie in a tile, as ``_COUNT_COLUMN_TYPES`` arrays.

    Keeps the candidates that can be in the movie's top ``k``, or all unpruned ones if ``k`` is None.
    """
    movies = _PackedMovies(tile, "movie")
    baskets = _PackedMovies(tile, "partner")
    order = np.argsort(movies.codes)
    codes, offsets = np.unique(movies.codes[order], return_index=True)
    lower_bounds = flatten(tile["floor"])[0][order[offsets]] - 1e-9
    rows_by_movie = np.split(
        np.repeat(np.arange(tile.num_rows), movies.lengths)[order], offsets[1:]
    )
    queries = zip(
        codes, rater_counts.of(codes), movies.masks(codes), lower_bounds, rows_by_movie
    )
    for code, n_raters, mask, min_sim, rows in queries:
        starts = baskets.starts[rows]
        ends = baskets.ends[rows]
        if min_sim > 0:
            code_range = rater_counts.codes_between(
                n_raters * min_sim**2, n_raters / min_sim**2
            )
            starts, ends = (baskets.first_from(rows, bound) for bound in code_range)
        others, counts = np.unique(
            baskets.codes[concat_ranges(starts, ends - starts)], return_counts=True
        )
        n_masked = np.bitwise_count(baskets.masks(others) & mask).astype(np.int64)
        other_n_raters = rater_counts.of(others)
        norm = np.sqrt(other_n_raters * n_raters)
        # Take k + 1 because a movie co-occurs with itself. For equal rater counts, code order
        # matches id order.
        limit = len(others) if k is None else k + 1
        top = top_k_indices(
            (counts + n_masked) / norm, others, limit, kinds=other_n_raters
        )
        top = top[others[top] != code]
        yield np.full(len(top), code), others[top], norm[top], n_masked[top], counts[
            top
        ]
