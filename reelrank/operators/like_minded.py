"""Find known users who rate like a new user: a similarity join with a minimum movie overlap.

User pairs that share a movie far outnumber the ratings, so candidate pairs are never shuffled.
Known users are hash-partitioned into blocks and new users into query blocks, keeping each user's
ratings together. Each combination of block and query block forms a tile of bounded size, which
returns only the top matches for each new user.

Prefix filtering limits the candidates: users with ``min_common`` shared movies share one outside
the ``min_common - 1`` most popular of either (Chaudhuri, Ganti and Kaushik, 2006). A tile therefore
generates candidates only from a new user's rarer movies, and looks up the most popular movies only
for candidates that can still reach the minimum overlap.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, explode, lit, sequence

from reelrank.defaults import TOP_N
from reelrank.functions.hashing import hash_bucket
from reelrank.functions.matrices import concat_ranges, to_numpy
from reelrank.functions.ties import argsort_by_group_and_score
from reelrank.operators.ranking import top_k_per_large_group
from reelrank.operators.ratings import raters
from reelrank.operators.skew import by_tile, prefilter_by_keys
from reelrank.schemas import PAIR_COLUMNS
from reelrank.session import partition_count
from reelrank.sources.scratch import materialize

MIN_COMMON = 5
# Target number of rows per block of known users and per query block of new users.
SLICE_ROWS = 2_000_000

_MAX_CO_RATINGS_PER_BATCH = 2**19
_MATCHES_SCHEMA = (
    "user_id BIGINT, other_user_id BIGINT, n_common BIGINT, mean_gap DOUBLE"
)


def find_similar_users(
    history: DataFrame,
    new_ratings: DataFrame,
    k: int = TOP_N,
    min_common: int = MIN_COMMON,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return the ``k`` most similar users in ``history`` for each user only in ``new_ratings``.

    A user's repeated ratings of a movie are averaged into ``opinion``. Matches are ranked by
    ascending ``mean_gap``, the mean absolute difference of those averages over the ``n_common``
    shared movies. A match requires at least ``min_common`` shared movies.
    """
    spark = history.sparkSession
    query_ratings = materialize(
        _mean_pair_ratings(new_ratings).join(raters(history), "user_id", "left_anti")
    )
    movies = materialize(query_ratings.select("item_id").distinct())
    known_ratings = materialize(
        _mean_pair_ratings(prefilter_by_keys(history, movies, "item_id"))
    )
    n_query = query_ratings.count()
    n_known = known_ratings.count()
    n_query_blocks = max(1, math.ceil(n_query / slice_rows))
    n_blocks = math.ceil(
        max(
            n_known / slice_rows, spark.sparkContext.defaultParallelism / n_query_blocks
        )
    )
    n_partitions = partition_count(
        spark, n_known * n_query_blocks + n_query * n_blocks, SLICE_ROWS
    )

    def match_tile(query_block: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            list(_top_k_matches_in_block(query_block, block, k, min_common))
            if len(query_block) and len(block)
            else []
        )
        return pa.Table.from_batches(batches) if batches else pa.table({})

    query_block_id = hash_bucket(n_query_blocks, "user_id")
    first_tile = hash_bucket(n_blocks, "user_id") * n_query_blocks
    query_tiles = sequence(
        query_block_id, lit(n_blocks * n_query_blocks - 1), lit(n_query_blocks)
    )
    query_blocks = query_ratings.withColumn("tile", explode(query_tiles))
    blocks = known_ratings.withColumn(
        "tile", explode(sequence(first_tile, first_tile + n_query_blocks - 1))
    )
    matches = (
        by_tile(query_blocks, n_partitions)
        .cogroup(by_tile(blocks, n_partitions))
        .applyInArrow(match_tile, _MATCHES_SCHEMA)
    )
    top_matches = top_k_per_large_group(
        matches, ["user_id"], -col("mean_gap"), "other_user_id", k
    )
    return top_matches.select(
        "user_id", "position", "other_user_id", "n_common", "mean_gap"
    )


def _mean_pair_ratings(ratings: DataFrame) -> DataFrame:
    return (
        ratings.dropna(subset=PAIR_COLUMNS)
        .groupBy(PAIR_COLUMNS)
        .agg(avg("rating").alias("opinion"))
    )


class _RaterIndex:
    """An inverted index of a block's mean ratings, sorted by block-local movie and user index."""

    def __init__(self, block: pa.Table) -> None:
        users, self.user_ids = pd.factorize(to_numpy(block["user_id"]))
        movies, self._movie_ids = pd.factorize(to_numpy(block["item_id"]))
        keys = movies * len(self.user_ids) + users
        order = np.argsort(keys)
        self._keys, self.users = keys[order], users[order]
        self.opinions = to_numpy(block["opinion"])[order]
        self.counts = np.bincount(movies)
        self.starts = np.cumsum(self.counts) - self.counts

    def movies(self, item_ids: np.ndarray) -> np.ndarray:
        """Return each movie's block-local index, or -1 if it has no ratings in this block."""
        return pd.Index(self._movie_ids).get_indexer(item_ids)

    def find(
        self, movies: np.ndarray, users: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and mean ratings of the (movie, user) pairs in the index."""
        keys = movies * len(self.user_ids) + users
        positions = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        found = np.flatnonzero(self._keys[positions] == keys)
        return found, self.opinions[positions[found]]


def _top_k_matches_in_block(
    query_block: pa.Table, block: pa.Table, k: int, min_common: int
) -> Iterator[pa.RecordBatch]:
    """Yield each new user's top ``k`` matches within one block, in batches of new users."""
    index = _RaterIndex(block)
    movies = index.movies(to_numpy(query_block["item_id"]))
    user_ids = to_numpy(query_block["user_id"])
    ratings = to_numpy(query_block["opinion"])
    order = np.lexsort((-index.counts[movies], user_ids))
    order = order[movies[order] >= 0]
    user_ids = user_ids[order]
    movies = movies[order]
    ratings = ratings[order]
    # Identify each new user by their first row. Their rows are sorted by descending popularity.
    user_starts = np.searchsorted(user_ids, user_ids)
    rare_rows = np.flatnonzero(np.arange(len(user_ids)) - user_starts >= min_common - 1)
    cumulative_co_ratings = np.cumsum(
        np.bincount(user_starts[rare_rows], index.counts[movies[rare_rows]])
    )
    batch_ids = (
        cumulative_co_ratings[user_starts[rare_rows]] // _MAX_CO_RATINGS_PER_BATCH
    )

    for rows in filter(
        len, np.split(rare_rows, np.flatnonzero(np.diff(batch_ids)) + 1)
    ):
        n_raters = index.counts[movies[rows]]
        rater_rows = concat_ranges(index.starts[movies[rows]], n_raters)
        pair_keys = (user_starts[rows] * len(index.user_ids)).repeat(
            n_raters
        ) + index.users[rater_rows]
        pairs, pair_idx, n_common = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        gap_sums = np.bincount(
            pair_idx,
            np.abs(ratings[rows].repeat(n_raters) - index.opinions[rater_rows]),
        )
        query_idx, other_idx = np.divmod(pairs, len(index.user_ids))
        for offset in reversed(range(min_common - 1)):
            shared, other_ratings = index.find(movies[query_idx + offset], other_idx)
            n_common[shared] += 1
            gap_sums[shared] += np.abs(
                ratings[query_idx[shared] + offset] - other_ratings
            )
            candidates = np.flatnonzero(n_common + offset >= min_common)
            query_idx, other_idx, n_common, gap_sums = (
                arr[candidates] for arr in (query_idx, other_idx, n_common, gap_sums)
            )
        other_ids = index.user_ids[other_idx]
        mean_gaps = gap_sums / n_common
        ranked = argsort_by_group_and_score(query_idx, -mean_gaps, other_ids)
        top_k = ranked[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield pa.record_batch(
            {
                "user_id": user_ids[query_idx[top_k]].astype(np.int64),
                "other_user_id": other_ids[top_k].astype(np.int64),
                "n_common": n_common[top_k],
                "mean_gap": mean_gaps[top_k],
            }
        )
