"""Jobs that prepare the metadata displayed with a recommended movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.functions.catalog import parse_genres, release_year
from reelrank.operators import catalog, duplicates, tags
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import resolve_output_folder
from reelrank.sources.tables import publish_table


def catalog_genres_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year from its title and parse its genres into an array."""
    return Dataset(spark, data_dir).movies.select(
        "item_id",
        "title",
        release_year(col("title")).alias("release_year"),
        parse_genres(col("genres")).alias("genre_list"),
    )


def movie_link_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    site_host: str = catalog.SITE_HOST,
    imdb_host: str = catalog.IMDB_HOST,
    tmdb_host: str = catalog.TMDB_HOST,
) -> DataFrame:
    """Build each movie's URLs for the service's own site, IMDb and TMDB."""
    links = Dataset(spark, data_dir).table("movie_links")
    return catalog.build_link_urls(links, site_host, imdb_host, tmdb_host)


def top_tags_per_movie(
    spark: SparkSession, data_dir: str, *, k: int = tags.TOP_TAGS
) -> DataFrame:
    """Return each movie's top ``k`` free-text tags by distinct user count."""
    return tags.top_tags(Dataset(spark, data_dir).table("movie_tags"), k)


def movie_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per movie with its links, rating stats, tagger count and most relevant tag."""
    dataset = Dataset(spark, data_dir)
    profiles = tags.movie_profiles(
        dataset.movies,
        dataset.table("movie_links"),
        dataset.history,
        dataset.table("movie_tags"),
        dataset.table("genome_scores"),
        dataset.table("genome_tags"),
    )
    return publish_table(
        profiles, f"{resolve_output_folder(spark, out_dir)}/movie_profiles"
    )


def find_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog entries and sum the rating counts across each group's ids."""
    dataset = Dataset(spark, data_dir)
    return duplicates.add_group_rating_counts(
        duplicates.duplicate_movies(dataset.movies), dataset.history
    )
