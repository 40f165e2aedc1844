"""Block ALS for large datasets, over ratings that are serialized and partitioned only once.

Users are hashed into small sub-partitions (strips), which are grouped into blocks. A task decodes
one strip at a time, so few blocks are needed, which limits vector replication. Each user block
sends each movie block pre-aggregated normal equations for popular movies, which mitigates skew,
and the vectors of the users who rated the other movies. As in MLlib, vectors and ratings use single
precision and sums use double precision.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from reelrank.functions.hashing import hash_bucket
from reelrank.functions.matrices import (
    matrix_to_lists,
    from_planes,
    lists_to_matrix,
    to_numpy,
    serialize_byte_shuffled,
)
from reelrank.model import AlsParams
from reelrank.operators.ratings import cached
from reelrank.operators.user_blocks import (
    movie_block_count,
    normal_equation_size,
    numbered,
    iter_slices,
    solve_normal_equations,
)
from reelrank.session import map_concurrently
from reelrank.sources.scratch import LoopCheckpoint, materialize

Batches = Iterator[pa.RecordBatch]

# A task holds one serialized user block (about 4 bytes per rating) and one decoded strip in memory.
_USER_BLOCKS = 8
_MAX_BLOCK_RATINGS = 50_000_000
_STRIP_RATINGS = 2_000_000
# Concurrent fits saturate the cores together, so each needs fewer blocks and less replication.
_SHARED_USER_BLOCKS, _SHARED_MOVIE_BLOCKS = 4, 2
# Movies with this many raters per user block are pre-aggregated there. This is only an
# optimization: the results for the other movies are unaffected.
_MANY_RATERS, _MAX_POPULAR_SUMS = 128, 2**22
_ROWS_AT_ONCE = 2**20
_MOVIES_AT_ONCE = 2**15
_CELLS_AT_ONCE = 2**13
_MESSAGE_SCHEMA = "address INT, numbers BINARY"


class _GroupedRatings(NamedTuple):
    """Ratings in a CSR-like layout: row ids (owners), row lengths, column indices and values."""

    owners: np.ndarray
    lengths: np.ndarray
    partners: np.ndarray
    ratings: np.ndarray


class InitialFactors(NamedTuple):
    """Initial vectors as ``(user_code, features)``, and the ``(user_id, user_code)`` mapping.

    Each code modulo ``buckets`` must equal the ``hash_bucket`` of its user id. This lets a vector
    be routed to the block that holds the user's ratings without a join.
    """

    vectors: DataFrame
    codes: DataFrame
    buckets: int


def fit_packed_als(
    ratings: DataFrame,
    n_ratings: int,
    movie_counts: DataFrame,
    start: InitialFactors,
    params: AlsParams,
    checkpoint_interval: int,
    shared: bool,
) -> list[DataFrame]:
    """Alternately solve for movies and users, and return materialized user and movie factors.

    ``n_ratings``, ``movie_counts`` (``item_id, n_ratings``) and ``shared`` (whether other fits run
    on the same cores) only affect how the work is partitioned.
    """
    layout = _layout(n_ratings, movie_counts, params, shared)

    def partition_by_user_block(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(layout.user_blocks, "address")

    def partition_by_movie_block(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(layout.movie_blocks, "address")

    def apply_per_user_block(func: Callable, messages: DataFrame) -> DataFrame:
        cogrouped = strips.groupBy("address").cogroup(
            partition_by_user_block(messages).groupBy("address")
        )
        return cogrouped.applyInArrow(
            lambda left, right: (
                func(left, right) if left.num_rows else _build_message_table({})
            ),
            _MESSAGE_SCHEMA,
        )

    user_id = col("user_id").cast("bigint")
    user_code = col("user_code").cast("int")
    block_id = hash_bucket(start.buckets, "user_id") % layout.user_blocks
    strip_in_block = hash_bucket(
        layout.strips // layout.user_blocks, lit("strip"), user_id
    )
    strip_id = block_id + layout.user_blocks * strip_in_block
    keyed_ratings = ratings.select(
        strip_id, user_id, expr("bigint(item_id)"), expr("float(rating)")
    )
    strips = partition_by_user_block(
        keyed_ratings.toDF("address", "user_id", "item_id", "rating")
        .mapInArrow(_pack_batches, _MESSAGE_SCHEMA)
        .repartitionById(layout.strips, "address")
        .mapInArrow(
            layout.packed_strip,
            "address INT, strip INT, movies BINARY, by_user BINARY, by_popular BINARY",
        )
    ).sortWithinPartitions("address")
    tiles = strips.groupBy("address").applyInArrow(
        lambda group: layout.tiles(group), _MESSAGE_SCHEMA
    )
    tiles = partition_by_movie_block(
        tiles.toDF("address", "tile")
    ).sortWithinPartitions("address")
    address = (user_code % start.buckets % layout.user_blocks).alias("address")
    codes = (
        start.codes.dropna()
        .select(address, user_id, user_code)
        .mapInArrow(_pack_batches, _MESSAGE_SCHEMA)
    )
    vectors = start.vectors.select(address, user_code, "features").mapInArrow(
        _pack_batches, _MESSAGE_SCHEMA
    )
    initial_messages = codes.selectExpr("*", "true AS is_code").union(
        vectors.selectExpr("*", "false")
    )

    with cached(strips), cached(tiles):
        # Once the caches are populated, the planner knows their partitioning and adds no shuffle.
        strips.count()
        tiles.count()
        user_messages = apply_per_user_block(layout.first_shares, initial_messages)
        checkpoint = LoopCheckpoint()
        for iteration in range(1, params.max_iter + 1):
            movie_factors = (
                tiles.join(
                    partition_by_movie_block(user_messages).hint("merge"), "address"
                )
                .sortWithinPartitions("address")
                .mapInArrow(layout.solved_movies, "movies BINARY, wanted BINARY")
            )
            if iteration == params.max_iter or iteration % checkpoint_interval == 0:
                movie_factors = checkpoint.replace(movie_factors)
            movie_messages = movie_factors.mapInArrow(layout.copies, _MESSAGE_SCHEMA)
            user_messages = apply_per_user_block(layout.next_shares, movie_messages)
        packed_factors = {
            "user_id": apply_per_user_block(layout.last_users, movie_messages).select(
                "numbers"
            ),
            "item_id": movie_factors.select("movies"),
        }
        factors = [
            df.mapInArrow(
                _decode_vector_batches, "id BIGINT, features ARRAY<FLOAT>"
            ).toDF(id_col, "features")
            for id_col, df in packed_factors.items()
        ]
        return map_concurrently(ratings.sparkSession, materialize, factors)


@dataclass(frozen=True)
class _BlockLayout:
    """Block and strip counts, plus the functions that tasks run on each partition.

    A tile is the static data that a movie block stores for one sender. User blocks have the lowest
    sender ids, and their tiles list the movies they rated. Strips have the remaining ids, and their
    tiles hold their ratings of non-popular movies.
    """

    user_blocks: int
    movie_blocks: int
    strips: int
    popular: np.ndarray
    params: AlsParams

    def packed_strip(self, batches: Batches) -> Batches:
        """Pack a partition into one row: all ratings by user, and popular-movie ratings by movie."""
        if not (batches := list(batches)):
            return
        messages = pa.Table.from_batches(batches)
        user_ids, item_ids, ratings = _decode_and_concat(messages["numbers"])
        item_ids, item_indices = numbered(item_ids)
        by_user = _runs(user_ids, item_indices, ratings)
        by_popular = _regroup_by_movie(
            by_user, item_ids, np.isin(item_ids, self.popular)
        )
        strip_id = messages["address"][0].as_py()
        yield pa.record_batch(
            {
                "address": np.int32([strip_id % self.user_blocks]),
                "strip": np.int32([strip_id]),
                "movies": [serialize_byte_shuffled(item_ids)],
                "by_user": [serialize_byte_shuffled(*by_user)],
                "by_popular": [serialize_byte_shuffled(*by_popular)],
            }
        )

    def tiles(self, strips: pa.Table) -> pa.Table:
        """Build the tiles for a user block and each of its strips."""
        tiles, all_item_ids = {}, np.empty(0, np.int64)
        for strip_id, item_ids, by_user, _ in _unpack_strips(strips):
            all_item_ids = _union_ids(all_item_ids, item_ids)
            item_blocks = self._unpopular_homes(item_ids)
            for block_id, address in self._addresses(self.user_blocks + strip_id):
                by_movie = _regroup_by_movie(by_user, item_ids, item_blocks == block_id)
                tiles[address] = serialize_byte_shuffled(
                    *by_movie._replace(partners=numbered(by_movie.partners)[1])
                )
        item_blocks = self._homes(all_item_ids)
        for block_id, address in self._addresses(strips["address"][0].as_py()):
            tiles[address] = serialize_byte_shuffled(
                all_item_ids[item_blocks == block_id]
            )
        return _build_message_table(tiles)

    def first_shares(self, strips: pa.Table, start: pa.Table) -> pa.Table:
        """Build the message for each tile from the initial user vectors."""
        is_code = to_numpy(start["is_code"])
        lookup_codes = _make_vector_lookup(
            *_decode_and_concat(start["numbers"].filter(is_code))
        )
        lookup_vectors = _make_vector_lookup(
            *_decode_and_concat(start["numbers"].filter(~is_code))
        )
        return self._shares(
            strips, lambda _, by_user: lookup_vectors(lookup_codes(by_user.owners))
        )

    def next_shares(self, strips: pa.Table, movie_messages: pa.Table) -> pa.Table:
        """Solve for user vectors given the movie vectors, and build the message for each tile."""
        return self._shares(strips, self._user_solver(movie_messages))

    def last_users(self, strips: pa.Table, movie_messages: pa.Table) -> pa.Table:
        """Solve for the final user vectors and return them with their ids, one row per strip."""
        solve = self._user_solver(movie_messages)
        return _build_message_table(
            {
                strip_id: serialize_byte_shuffled(
                    by_user.owners, solve(item_ids, by_user)
                )
                for strip_id, item_ids, by_user, _ in _unpack_strips(strips)
            }
        )

    def solved_movies(self, batches: Batches) -> Batches:
        """Accumulate a movie block's normal equations from streamed messages, then solve them."""
        rows = chain.from_iterable(
            zip(b["address"], b["tile"], b["numbers"]) for b in batches
        )
        requested_ids = [np.empty(0, np.int64)] * self.user_blocks
        item_ids = requested_ids[0]
        gram_terms = 0.0
        first_strip_address = self.user_blocks * self.movie_blocks
        for is_from_strip, group in groupby(
            rows, lambda row: row[0].as_py() >= first_strip_address
        ):
            if is_from_strip:
                for _, tile, payload in group:
                    by_movie = _GroupedRatings(*from_planes(tile))
                    _accumulate_normal_equations(
                        sums, item_ids, by_movie, *from_planes(payload), self.params
                    )
                continue
            popular_sums = np.zeros(
                (len(self.popular), normal_equation_size(self.params))
            )
            for address, tile, payload in group:
                (requested_ids[address.as_py() // self.movie_blocks],) = from_planes(
                    tile
                )
                popular_indices, partial_sums, partial_gram = from_planes(payload)
                popular_sums[popular_indices] += partial_sums
                gram_terms += partial_gram
            item_ids = _union_ids(*requested_ids)
            sums = np.zeros((len(item_ids), normal_equation_size(self.params)))
            sums[np.isin(item_ids, self.popular)] = popular_sums[
                np.isin(self.popular, item_ids)
            ]
        for chunk in iter_slices(len(item_ids), _MOVIES_AT_ONCE):
            ids, vectors = item_ids[chunk], _solve_factors(
                sums[chunk] + gram_terms, self.params
            )
            chunk_requests = (
                r[r.searchsorted(ids[0]) : r.searchsorted(ids[-1], "right")]
                for r in requested_ids
            )
            yield pa.record_batch(
                {
                    "movies": [serialize_byte_shuffled(ids, vectors)],
                    "wanted": [
                        serialize_byte_shuffled(
                            *(np.isin(ids, r).view(np.uint8) for r in chunk_requests)
                        )
                    ],
                }
            )

    def copies(self, batches: Batches) -> Batches:
        """Replicate movie ids and vectors to the user blocks that rated those movies."""
        for batch in batches:
            for packed_movies, packed_masks in zip(batch["movies"], batch["wanted"]):
                ids, vectors = from_planes(packed_movies)
                partial_gram = _implicit_gram_terms(vectors, self.params)[None]
                yield from _build_message_table(
                    {
                        block_id: serialize_byte_shuffled(
                            ids[mask > 0], vectors[mask > 0], partial_gram
                        )
                        for block_id, mask in enumerate(from_planes(packed_masks))
                    }
                ).to_batches()

    def _user_solver(self, movie_messages: pa.Table) -> Callable:
        *movie_factors, partial_grams = _decode_and_concat(movie_messages["numbers"])
        lookup_vectors = _make_vector_lookup(*movie_factors)
        gram_terms = partial_grams.sum(axis=0)

        def solve(item_ids: np.ndarray, by_user: _GroupedRatings) -> np.ndarray:
            user_vectors = np.empty((len(by_user.owners), self.params.rank), np.float32)
            for user_indices, sums in _iter_normal_equations(
                by_user, lookup_vectors(item_ids), self.params
            ):
                user_vectors[user_indices] = _solve_factors(
                    sums + gram_terms, self.params
                )
            return user_vectors

        return solve

    def _shares(self, strips: pa.Table, get_user_vectors: Callable) -> pa.Table:
        messages = {}
        sums = np.zeros((len(self.popular), normal_equation_size(self.params)))
        gram_terms = 0.0
        for strip_id, item_ids, by_user, by_popular in _unpack_strips(strips):
            user_vectors = get_user_vectors(item_ids, by_user)
            gram_terms += _implicit_gram_terms(user_vectors, self.params)
            _accumulate_normal_equations(
                sums, self.popular, by_popular, user_vectors, self.params
            )
            send_mask = np.zeros((self.movie_blocks + 1, len(user_vectors)), bool)
            send_mask[
                self._unpopular_homes(item_ids)[by_user.partners],
                _owner_indices(by_user),
            ] = True
            for block_id, address in self._addresses(self.user_blocks + strip_id):
                messages[address] = serialize_byte_shuffled(
                    user_vectors[send_mask[block_id]]
                )
        for block_id, address in self._addresses(strips["address"][0].as_py()):
            popular_indices = np.flatnonzero(self._homes(self.popular) == block_id)
            messages[address] = serialize_byte_shuffled(
                popular_indices, sums[popular_indices], gram_terms
            )
        return _build_message_table(messages)

    def _addresses(self, sender_id: int) -> Iterator[tuple[int, int]]:
        """Return ``(movie block id, tile address)`` for each of a sender's tiles."""
        return enumerate(
            range(sender_id * self.movie_blocks, (sender_id + 1) * self.movie_blocks)
        )

    def _homes(self, item_ids: np.ndarray) -> np.ndarray:
        """Assign each movie to a block using a multiplicative hash."""
        hashes = item_ids.astype(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> np.uint64(32)
        return hashes.astype(np.int64) % self.movie_blocks

    def _unpopular_homes(self, item_ids: np.ndarray) -> np.ndarray:
        """Like ``_homes``, but map popular movies to a sentinel one past the last block."""
        return np.where(
            np.isin(item_ids, self.popular), self.movie_blocks, self._homes(item_ids)
        )


def _layout(
    n_ratings: int, movie_counts: DataFrame, params: AlsParams, shared: bool
) -> _BlockLayout:
    min_user_blocks = _SHARED_USER_BLOCKS if shared else _USER_BLOCKS
    n_user_blocks = max(min_user_blocks, math.ceil(n_ratings / _MAX_BLOCK_RATINGS))
    n_strips = n_user_blocks * math.ceil(n_ratings / n_user_blocks / _STRIP_RATINGS)
    n_movies, n_counted = movie_counts.agg(count("*"), F.sum("n_ratings")).first()
    popular = (
        movie_counts.filter(
            col("n_ratings") >= _MANY_RATERS * n_user_blocks * n_counted / n_ratings
        )
        .orderBy(desc("n_ratings"), "item_id")
        .limit(_MAX_POPULAR_SUMS // normal_equation_size(params))
    )
    popular = np.sort(to_numpy(popular.toArrow()["item_id"]).astype(np.int64))
    n_movie_blocks = movie_block_count(
        n_movies, params, _SHARED_MOVIE_BLOCKS if shared else None
    )
    return _BlockLayout(n_user_blocks, n_movie_blocks, n_strips, popular, params)


def _pack_batches(batches: Batches) -> Batches:
    """Buffer consecutive batches and serialize each buffer into one message per ``address``."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= _ROWS_AT_ONCE:
            yield from _pack_by_address(pa.Table.from_batches(buffer)).to_batches()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _pack_by_address(pa.Table.from_batches(buffer)).to_batches()


def _pack_by_address(rows: pa.Table) -> pa.Table:
    addresses, *columns = (
        (
            lists_to_matrix(column).astype(np.float32)
            if pa.types.is_list(column.type)
            else to_numpy(column)
        )
        for column in rows.columns
    )
    if not np.isfinite(columns[-1]).all():
        raise ValueError(f"{rows.column_names[-1]} must not be null, NaN or infinite")
    return _build_message_table(
        {
            addresses[indices[0]]: serialize_byte_shuffled(
                *(column[indices] for column in columns)
            )
            for indices in _group_indices_by_value(addresses)
        }
    )


def _build_message_table(numbers: dict[int, bytes]) -> pa.Table:
    payloads = pa.array(list(numbers.values()), pa.binary())
    return pa.table({"address": np.int32(list(numbers)), "numbers": payloads})


def _decode_and_concat(values: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*map(from_planes, values))]


def _unpack_strips(
    strips: pa.Table,
) -> Iterator[tuple[int, np.ndarray, _GroupedRatings, _GroupedRatings]]:
    for strip_id, packed_ids, *packed_ratings in zip(
        *strips.drop_columns("address").columns
    ):
        yield strip_id.as_py(), *from_planes(packed_ids), *(
            _GroupedRatings(*from_planes(part)) for part in packed_ratings
        )


def _decode_vector_batches(batches: Batches) -> Batches:
    for batch in batches:
        for ids, vectors in map(from_planes, batch[0]):
            yield pa.record_batch({"id": ids, "features": matrix_to_lists(vectors)})


def _make_vector_lookup(
    ids: np.ndarray, vectors: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    return lambda keys: vectors.take(order[ids.searchsorted(keys)], axis=0)


def _union_ids(*sorted_ids: np.ndarray) -> np.ndarray:
    ids = np.sort(np.concatenate(sorted_ids), kind="stable")
    return np.delete(ids, np.flatnonzero(ids[1:] == ids[:-1]))


def _group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(values, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(values[order])) + 1)
        if len(order)
        else []
    )


def _runs(
    owners: np.ndarray, partners: np.ndarray, ratings: np.ndarray
) -> _GroupedRatings:
    ids, owner_indices = numbered(owners)
    order = np.argsort(owner_indices.astype(np.int64) << 32 | partners)
    return _GroupedRatings(
        ids,
        np.bincount(owner_indices).astype(np.int32),
        partners[order],
        ratings[order],
    )


def _owner_indices(grouped: _GroupedRatings) -> np.ndarray:
    """Return each rating's index into ``grouped.owners``."""
    return np.repeat(np.arange(len(grouped.owners), dtype=np.int32), grouped.lengths)


def _regroup_by_movie(
    by_user: _GroupedRatings, item_ids: np.ndarray, item_mask: np.ndarray
) -> _GroupedRatings:
    mask = item_mask[by_user.partners]
    return _runs(
        item_ids[by_user.partners[mask]],
        _owner_indices(by_user)[mask],
        by_user.ratings[mask],
    )


def _iter_normal_equations(
    grouped: _GroupedRatings, vectors: np.ndarray, params: AlsParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield owner indices with each owner's count, right-hand side and upper Gram triangle."""
    offsets, (triu_rows, triu_cols) = (
        grouped.lengths.cumsum() - grouped.lengths,
        np.triu_indices(params.rank),
    )
    for owner_indices in _group_indices_by_value(grouped.lengths):
        length = grouped.lengths[owner_indices[0]]
        for chunk in iter_slices(
            len(owner_indices), math.ceil(_CELLS_AT_ONCE / length)
        ):
            rating_indices = offsets[owner_indices[chunk], None] + np.arange(length)
            x = vectors.take(grouped.partners[rating_indices], axis=0).astype(
                np.float64
            )
            target = grouped.ratings[rating_indices].astype(np.float64)[:, :, None]
            weighted, n = x, np.full(len(x), length)
            if params.implicit:
                confidence = params.alpha * np.abs(target)
                preference = target > 0
                weighted = x * confidence
                target = preference * (1 + confidence)
                n = preference.sum(axis=1)
            products = x.transpose(0, 2, 1) @ np.concatenate([weighted, target], axis=2)
            yield owner_indices[chunk], np.column_stack(
                [n, products[:, :, -1], products[:, triu_rows, triu_cols]]
            )


def _accumulate_normal_equations(
    sums: np.ndarray,
    ids: np.ndarray,
    grouped: _GroupedRatings,
    vectors: np.ndarray,
    params: AlsParams,
) -> None:
    row_indices = ids.searchsorted(grouped.owners)
    for owner_indices, terms in _iter_normal_equations(grouped, vectors, params):
        sums[row_indices[owner_indices]] += terms


def _implicit_gram_terms(vectors: np.ndarray, params: AlsParams) -> np.ndarray:
    """Return the Gram terms added to every normal equation, as implicit ALS counts all pairs."""
    sums = np.zeros(normal_equation_size(params))
    if params.implicit:
        x = vectors.astype(np.float64)
        sums[1 + params.rank :] = (x.T @ x)[np.triu_indices(params.rank)]
    return sums


def _solve_factors(sums: np.ndarray, params: AlsParams) -> np.ndarray:
    return solve_normal_equations(sums.T, params)[0].astype(np.float32)
