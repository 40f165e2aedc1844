"""Tag genome operators: per-movie relevance vectors, user tag profiles and tag id remapping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when

from reelrank.functions.catalog import is_valid_relevance
from reelrank.functions.hashing import hash_bucket
from reelrank.functions.matrices import (
    flatten,
    matrix_to_lists,
    lists_to_matrix,
    to_numpy,
)
from reelrank.functions.text import tag_match_key
from reelrank.functions.ties import top_k_mask_per_row
from reelrank.operators.ranking import top_k_per_small_group
from reelrank.operators.ratings import liked_pairs
from reelrank.operators.skew import HotKeys, by_tile, lookup
from reelrank.operators.tags import TOP_TAGS
from reelrank.session import partition_count
from reelrank.sources.scratch import materialize

_VALUES_PER_TILE = 2**24
# Maximum number of vector elements per Arrow batch or Parquet row group.
_VALUES_PER_BATCH = 2**21


def collect_tag_vocabulary(df: DataFrame) -> np.ndarray:
    """Collect the distinct ``tag_id`` values in vector index order; only as large as one vector."""
    return np.sort(to_numpy(df.select("tag_id").distinct().toArrow()["tag_id"]))


def build_relevance_vectors(
    scores: DataFrame, tag_ids: np.ndarray | None = None
) -> DataFrame:
    """Return ``(item_id, features)`` for each movie in ``scores``, over ``tag_ids`` or all tags.

    A relevance that is missing, null or outside [0, 1] is treated as 0.
    """
    vocabulary = collect_tag_vocabulary(scores) if tag_ids is None else tag_ids
    batch_rows = max(1, _VALUES_PER_BATCH // max(1, len(vocabulary)))

    def densify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, lengths = flatten(batch["tag_id"])
        in_vocab = np.isin(ids, vocabulary)
        row_indices = np.repeat(np.arange(len(lengths)), lengths)[in_vocab]
        vectors = np.zeros((len(lengths), len(vocabulary)))
        relevances = flatten(batch["relevance"])[0]
        vectors[row_indices, np.searchsorted(vocabulary, ids[in_vocab])] = relevances[
            in_vocab
        ]
        return pa.record_batch(
            {"item_id": batch["item_id"], "features": matrix_to_lists(vectors)}
        )

    def densify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(densify_batch, pa.table(batch).to_batches(batch_rows))

    valid_entry = when(
        is_valid_relevance(col("relevance")), struct("tag_id", "relevance")
    )
    # A movie has one row per tag, so each list is at most as long as the vocabulary.
    entries = scores.groupBy("item_id").agg(collect_list(valid_entry).alias("entries"))
    sparse = entries.select("item_id", "entries.tag_id", "entries.relevance")
    vectors = sparse.mapInArrow(
        densify_partition, "item_id BIGINT, features ARRAY<DOUBLE>"
    )
    return materialize(vectors, **{"parquet.block.row.count.limit": batch_rows})


def top_tags_by_user(
    ratings: DataFrame,
    scores: DataFrame,
    tags: DataFrame,
    k: int = TOP_TAGS,
    tile_values: int = _VALUES_PER_TILE,
) -> DataFrame:
    """Return each user's top ``k`` tags by mean relevance over the movies they liked.

    Users are hash-partitioned into tiles, and each tile receives its movies' vectors once, which
    avoids shuffling a row per like and tag. Users with more likes than fit in a tile are salted.
    """
    tag_ids = collect_tag_vocabulary(tags)
    vectors = build_relevance_vectors(scores, tag_ids)
    liked = materialize(
        lookup(liked_pairs(ratings), (vectors.select("item_id"), "item_id"))
    )
    tile_rows = max(1, tile_values // max(1, len(tag_ids)))
    hot_users = HotKeys(liked, "user_id", tile_rows)
    n_tiles = partition_count(ratings.sparkSession, liked.count(), tile_rows)

    likes = hot_users.split(liked, "item_id").withColumn(
        "tile", hash_bucket(n_tiles, *hot_users.join_keys)
    )
    likes = likes.select(
        "tile", "user_id", "item_id", hot_users.is_hot.alias("is_partial")
    )
    tile_vectors = likes.select("tile", "item_id").distinct().join(vectors, "item_id")
    sums = (
        by_tile(likes, n_tiles)
        .cogroup(by_tile(tile_vectors, n_tiles))
        .applyInArrow(
            lambda pairs, movies: _sum_liked_relevance(pairs, movies, tag_ids, k),
            "user_id BIGINT, tag_id BIGINT, total DOUBLE, n_movies BIGINT",
        )
    )
    # After the per-tile top k, a user has k rows, or one per tag and salt bucket if salted.
    means = (
        sums.repartition("user_id")
        .groupBy("user_id", "tag_id")
        .agg(
            (F.sum("total") / F.sum("n_movies")).alias("avg_relevance"),
            F.sum("n_movies").alias("n_movies"),
        )
    )
    top_k = top_k_per_small_group(means, ["user_id"], col("avg_relevance"), "tag_id", k)
    return top_k.join(tags, "tag_id").select(
        "user_id", "position", "tag_id", "tag", "avg_relevance", "n_movies"
    )


def remap_tags(named_scores: DataFrame, current_tags: DataFrame) -> DataFrame:
    """Map another export's scores to the current ``tag_id`` by tag name, or null if unmatched."""
    join_key = tag_match_key(col("tag")).alias("name")
    current = current_tags.groupBy(join_key).agg(F.min("tag_id").alias("tag_id"))
    exported = named_scores.select(
        "item_id", col("tag_id").alias("export_tag_id"), "relevance", join_key
    )
    return lookup(exported, (current, "name"), how="left").select(
        "item_id", "export_tag_id", "tag_id", "relevance"
    )


def _sum_liked_relevance(
    likes: pa.Table, movies: pa.Table, tag_ids: np.ndarray, k: int
) -> pa.Table:
    """Sum each user's liked vectors; keep the top ``k`` tags, or all tags if the sum is partial."""
    likes = likes.sort_by("user_id")
    movies = movies.sort_by("item_id")
    movie_indices = np.searchsorted(
        to_numpy(movies["item_id"]), to_numpy(likes["item_id"])
    )
    user_ids, starts, counts = np.unique(
        to_numpy(likes["user_id"]), return_index=True, return_counts=True
    )
    totals = np.add.reduceat(lists_to_matrix(movies["features"])[movie_indices], starts)

    mask = (
        top_k_mask_per_row(totals / counts[:, None], k)
        | to_numpy(likes["is_partial"])[starts, None]
    )
    user_indices, tag_indices = mask.nonzero()
    return pa.table(
        {
            "user_id": user_ids[user_indices],
            "tag_id": tag_ids[tag_indices],
            "total": totals[mask],
            "n_movies": counts[user_indices],
        }
    )
