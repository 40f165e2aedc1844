"""Per-movie, per-user and overall statistics. All use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    percentile_approx,
    stddev_pop,
)

from reelrank.functions.times import event_time

PERCENTILES = (10, 25, 50, 75, 90, 99)


def item_stats(ratings: DataFrame) -> DataFrame:
    """Return ``(item_id, n_ratings, avg_rating)`` per rated movie, counting rows and not users."""
    return ratings.groupBy("item_id").agg(
        count("*").alias("n_ratings"), avg("rating").alias("avg_rating")
    )


def with_item_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``n_ratings`` and ``avg_rating`` to every movie; unrated movies get 0 and null."""
    return movies.join(item_stats(ratings), "item_id", "left").fillna({"n_ratings": 0})


def user_stats(ratings: DataFrame) -> DataFrame:
    """Return each user's rating and movie counts, rating mean and stddev, and time range."""
    return ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        count_distinct("item_id").alias("n_movies"),
        avg("rating").alias("avg_rating"),
        stddev_pop("rating").alias("stddev_rating"),
        F.min("rated_sec").alias("first_sec"),
        F.max("rated_sec").alias("last_sec"),
    )


def union_user_and_movie_tables(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union a per-user and a per-movie table, keyed by ``side`` and ``id``."""
    users = users.withColumnRenamed("user_id", "id").select(
        lit("user").alias("side"), "*"
    )
    movies = movies.withColumnRenamed("item_id", "id").select(
        lit("movie").alias("side"), "*"
    )
    return users.unionByName(movies)


def ratings_per_id(ratings: DataFrame) -> DataFrame:
    """Return ``(side, id, n_ratings)`` for every user and every movie in a single scan."""
    ids = ratings.selectExpr(
        "stack(2, 'user', user_id, 'movie', item_id) AS (side, id)"
    )
    return ids.groupBy("side", "id").agg(count("*").alias("n_ratings"))


def rating_count_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of user and movie rating counts, to ``1 / accuracy`` rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = (
        ratings_per_id(ratings)
        .groupBy("side")
        .agg(
            count("*").alias("n_ids"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("n_ratings", fractions, accuracy).alias("n_ratings"),
        )
    )
    exploded = summary.select(
        "side", "n_ids", inline(arrays_zip("percentile", "n_ratings"))
    )
    return exploded.select("side", "percentile", "n_ids", "n_ratings")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(source, n_rows)`` for each named table."""
    counts = [
        table.agg(lit(name).alias("source"), count("*").alias("n_rows"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def dataset_counts(ratings: DataFrame, movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row with table row counts, the distinct user count and the rating time range."""
    combined = (
        ratings.select(lit("rating").alias("kind"), "user_id", "rated_sec")
        .unionByName(
            tags.select(lit("tag").alias("kind"), "user_id"), allowMissingColumns=True
        )
        .unionByName(
            movies.select(lit("movie").alias("kind")), allowMissingColumns=True
        )
    )
    return combined.agg(
        count_if(col("kind") == "rating").alias("n_ratings"),
        count_if(col("kind") == "movie").alias("n_movies"),
        count_if(col("kind") == "tag").alias("n_tag_applications"),
        count_distinct("user_id").alias("n_users"),
        event_time(F.min("rated_sec")).alias("first_rated_at"),
        event_time(F.max("rated_sec")).alias("last_rated_at"),
    )
