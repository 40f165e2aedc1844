"""Filters on the movie catalog, and joins that enrich rows with movie metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, concat, explode, lit

from reelrank.defaults import MIN_RATINGS
from reelrank.functions.catalog import parse_genres
from reelrank.operators.ratings import filter_user_ratings
from reelrank.operators.skew import lookup

# Placeholder hosts for the service's own site and the two external movie databases.
SITE_HOST = "site.example"
IMDB_HOST = "titles.example"
TMDB_HOST = "films.example"


def select_movie_titles(movies: DataFrame) -> DataFrame:
    """Return ``(item_id, title)`` for every movie."""
    return movies.select("item_id", "title")


def attach_titles(df: DataFrame, movies: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``title``. By default, rows for movies missing from the catalog are dropped."""
    return df.join(select_movie_titles(movies), "item_id", how)


def attach_item_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the ``item_stats`` columns. Rows for movies without ratings are dropped."""
    return df.join(stats, "item_id")


def attach_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each row into one row per ``genre`` of its movie."""
    return attach_genre_lists(df, movies).withColumn("genre", explode("genre"))


def attach_genre_lists(
    df: DataFrame, movies: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Add the movie's genres as a ``genre`` array, dropping movies missing from the catalog."""
    genre_lists = movies.select("item_id", parse_genres(col("genres")).alias("genre"))
    return lookup(df, (genre_lists, "item_id"), tasks=n_tasks)


def filter_min_ratings(df: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Keep the rows whose ``n_ratings`` is at least ``min_ratings``."""
    return df.filter(col("n_ratings") >= min_ratings)


def filter_genres(movies: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Keep the movies that have any of the given genres (exact, case-sensitive match)."""
    return movies.filter(arrays_overlap(parse_genres(col("genres")), lit(list(genres))))


def filter_recent(movies: DataFrame, ratings: DataFrame, since: int) -> DataFrame:
    """Keep the movies with a rating at or after ``since``, in epoch seconds."""
    recent = ratings.filter(col("rated_sec") >= since).select("item_id").distinct()
    return movies.join(recent, "item_id", "left_semi")


def filter_movies(
    movies: DataFrame,
    ratings: DataFrame,
    genres: Sequence[str] = (),
    since: int | None = None,
) -> DataFrame:
    """Apply ``filter_genres`` if ``genres`` is given, and ``filter_recent`` if ``since`` is."""
    filtered = filter_genres(movies, genres) if genres else movies
    return filtered if since is None else filter_recent(filtered, ratings, since)


def get_unrated_pairs(user_id: int, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the movies that the user has not rated, with ``user_id`` as the first column."""
    rated = filter_user_ratings(ratings, user_id).select("item_id").distinct()
    user_col = lit(user_id).cast("bigint").alias("user_id")
    return movies.join(rated, "item_id", "left_anti").select(user_col, "*")


def build_link_urls(
    links: DataFrame,
    site_host: str = SITE_HOST,
    imdb_host: str = IMDB_HOST,
    tmdb_host: str = TMDB_HOST,
) -> DataFrame:
    """Build each movie's site, IMDb and TMDB URLs. A null id produces a null URL."""
    return links.select(
        "item_id",
        concat(lit(f"https://{site_host}/movies/"), "item_id").alias("site_url"),
        concat(lit(f"http://{imdb_host}/title/tt"), "imdb_id", lit("/")).alias(
            "imdb_url"
        ),
        concat(lit(f"https://{tmdb_host}/movie/"), "tmdb_id").alias("tmdb_url"),
    )
