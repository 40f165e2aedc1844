"""Jobs that summarize the rating history. Most exclude null or out-of-range ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from reelrank.defaults import TOP_N, MIN_RATINGS, MIN_RATINGS_THRESHOLDS
from reelrank.operators import genome, genres, stats
from reelrank.operators.ranking import preview
from reelrank.operators.tags import TOP_TAGS
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import resolve_output_folder
from reelrank.sources.tables import publish_table


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all ratings, movies, tag applications and users, and report the ratings' time range."""
    data = Dataset(spark, data_dir)
    return stats.dataset_counts(
        data.table("ratings"), data.movies, data.table("movie_tags")
    )


def ratings_preview(spark: SparkSession, data_dir: str, *, n: int = 3) -> DataFrame:
    """Return the first ``n`` ratings ordered by user and movie, including invalid rows."""
    sort_keys = [
        asc_nulls_last(name) for name in ("user_id", "item_id", "rated_sec", "rating")
    ]
    return preview(Dataset(spark, data_dir).table("ratings"), n, sort_keys)


def item_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[int] = MIN_RATINGS_THRESHOLDS,
) -> DataFrame:
    """Compute each movie's rating count and mean, and flag which thresholds the count meets."""
    flags = {
        f"at_least_{threshold}": col("n_ratings") >= threshold
        for threshold in thresholds
    }
    return stats.item_stats(Dataset(spark, data_dir).history).withColumns(flags)


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's rating activity and tendency to rate high or low."""
    return stats.user_stats(Dataset(spark, data_dir).history)


def approx_rating_count_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = stats.PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of rating counts per movie and per user, to help choose thresholds."""
    return stats.rating_count_quantiles(Dataset(spark, data_dir).history, percentiles)


def top_rated_by_genre(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return the top-rated movies per genre among those with at least ``min_ratings`` ratings."""
    data = Dataset(spark, data_dir)
    return genres.top_rated_by_genre(data.history, data.movies, k, min_ratings)


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating count, rater count, mean rating and share by genre and year."""
    data = Dataset(spark, data_dir)
    return genres.genre_trends(data.history, data.movies)


def approx_genre_audiences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish cardinality sketches by genre and year, and use them to estimate distinct raters."""
    data = Dataset(spark, data_dir)
    sketches = genres.audience_sketches(data.history, data.movies)
    published = publish_table(
        sketches, f"{resolve_output_folder(spark, out_dir)}/audience_sketches"
    )
    return genres.estimate_distinct_raters(published)


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's genre preferences, for choosing which genre lists to show them."""
    data = Dataset(spark, data_dir)
    return genres.user_genre_profiles(data.history, data.movies)


def user_taste_tags(
    spark: SparkSession, data_dir: str, *, k: int = TOP_TAGS
) -> DataFrame:
    """Return each user's top-k tags by relevance to the movies they liked."""
    data = Dataset(spark, data_dir)
    return genome.top_tags_by_user(
        data.history, data.table("genome_scores"), data.table("genome_tags"), k
    )
