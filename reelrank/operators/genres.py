"""Rating aggregations by genre. A rating counts once for each genre of its movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    xxhash64,
)

from reelrank.defaults import TOP_N, MIN_RATINGS
from reelrank.functions.catalog import parse_genres
from reelrank.functions.times import utc_year
from reelrank.operators.catalog import (
    attach_item_stats,
    attach_genre_lists,
    attach_genres,
    filter_min_ratings,
)
from reelrank.operators.ranking import top_k_per_large_group
from reelrank.operators.skew import HotKeys
from reelrank.operators.stats import item_stats
from reelrank.session import MAX_TASKS, partition_count

# 2 ** 14 registers give a sketch a standard error of 0.8% in at most 16 KiB.
SKETCH_PRECISION = 14

_RATINGS_PER_TASK = 250_000


def top_rated_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return each genre's top ``k`` movies by mean rating, among those with enough ratings."""
    candidates = attach_item_stats(
        movies, filter_min_ratings(item_stats(ratings), min_ratings)
    )
    exploded = candidates.withColumn("genre", explode(parse_genres(col("genres"))))
    top_k = top_k_per_large_group(exploded, ["genre"], col("avg_rating"), "item_id", k)
    return top_k.select(
        "genre", "position", "item_id", "title", "avg_rating", "n_ratings"
    )


def genre_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count, distinct raters, mean rating and yearly share per genre and year."""
    with_year = _add_rated_year(ratings)
    trends = (
        _attach_genres_partitioned_by_user(with_year, movies)
        .groupBy("genre", "rated_year")
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            avg("rating").alias("avg_rating"),
        )
    )
    return _add_rating_share(trends, with_year, "rated_year")


def user_genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count, mean rating and share of the user's ratings per user and genre."""
    profiles = (
        _attach_genres_partitioned_by_user(ratings, movies)
        .groupBy("user_id", "genre")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("avg_rating"))
    )
    return _add_rating_share(profiles, ratings, "user_id")


def audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count and a HyperLogLog sketch of ``raters`` per genre and year."""
    return (
        attach_genres(_add_rated_year(ratings), movies)
        .groupBy("genre", "rated_year")
        .agg(
            count("*").alias("n_ratings"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("raters"),
        )
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre, by year and for ``all`` years, from ``audience_sketches``.

    Sketches from separate batches may be passed together; a user in several is counted once.
    """
    periods = explode(array(col("rated_year").cast("string"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("genre", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("approx_users"),
        )
    )


def _attach_genres_partitioned_by_user(
    ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Like ``attach_genres``, but partitioned by user with a bounded number of ratings per task.

    Partial aggregation by user and genre is ineffective when a user's ratings span partitions, and
    tasks sized by compressed bytes would each hold millions of groups in memory. Very active users
    are salted to limit skew.
    """
    n_tasks = min(
        partition_count(ratings.sparkSession, ratings.count(), _RATINGS_PER_TASK),
        MAX_TASKS,
    )
    hot_users = HotKeys(ratings, "user_id")
    joined = attach_genre_lists(
        ratings.withColumn("origin", spark_partition_id()), movies, n_tasks
    )
    salted = hot_users.split(joined, xxhash64("item_id", "origin"))
    return salted.repartition(n_tasks, *hot_users.join_keys).withColumn(
        "genre", explode("genre")
    )


def _add_rated_year(ratings: DataFrame) -> DataFrame:
    timestamped = ratings.filter(col("rated_sec").isNotNull())
    return timestamped.withColumn("rated_year", utc_year(col("rated_sec")))


def _add_rating_share(groups: DataFrame, ratings: DataFrame, key: str) -> DataFrame:
    """Add ``share``: ``n_ratings`` over the total per ``key``, including ratings with no genre."""
    totals = ratings.groupBy(key).agg(count("*").alias("n_all"))
    share = col("n_ratings") / col("n_all")
    return groups.join(totals, key).select(*groups.columns, share.alias("share"))
