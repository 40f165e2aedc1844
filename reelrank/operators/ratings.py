"""Basic operations on ratings DataFrames: filtering, projection, union and deduplication."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from reelrank.defaults import LIKED_RATING_THRESHOLD
from reelrank.functions.ratings import is_in_rating_range
from reelrank.schemas import PAIR_COLUMNS


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows whose rating is null or out of range."""
    return ratings.filter(is_in_rating_range(col("rating")))


def filter_user_ratings(ratings: DataFrame, user_id: int) -> DataFrame:
    """Return the ratings of the given user."""
    return ratings.filter(col("user_id") == user_id)


def raters(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values."""
    return ratings.select("user_id").distinct()


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """Select ``(user_id, item_id)`` from every row, for use as prediction requests."""
    return ratings.select(PAIR_COLUMNS)


def liked_pairs(
    ratings: DataFrame, min_stars: float = LIKED_RATING_THRESHOLD
) -> DataFrame:
    """Return the distinct user-item pairs with any rating of ``min_stars`` or higher."""
    return rating_pairs(ratings.filter(col("rating") >= min_stars)).distinct()


def union_ratings(base: DataFrame, new: DataFrame) -> DataFrame:
    """Union two DataFrames by name, keeping duplicates and filling missing columns with null."""
    return base.unionByName(new, allowMissingColumns=True)


def recency_key() -> Column:
    """Return a key that orders a pair's ratings by timestamp (null is oldest), then by rating."""
    return struct("rated_sec", "rating")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, as ``(user_id, item_id, rating, rated_sec)``."""
    latest = ratings.groupBy(PAIR_COLUMNS).agg(F.max(recency_key()).alias("winner"))
    return latest.select(*PAIR_COLUMNS, "winner.rating", "winner.rated_sec")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
