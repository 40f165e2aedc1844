"""Free-text tag aggregations and per-movie profiles that combine all source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    length,
    min_by,
    struct,
)

from reelrank.functions.catalog import is_valid_relevance
from reelrank.functions.text import normalize_tag
from reelrank.operators.catalog import select_movie_titles
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.stats import with_item_stats

TOP_TAGS = 5


def top_tags(movie_tags: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """Return each movie's top ``k`` tags by distinct users, normalizing case and whitespace."""
    counts = (
        movie_tags.filter(col("tag").rlike(r"\S"))
        .withColumn("tag", normalize_tag(col("tag")))
        .groupBy("item_id", "tag")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    ranked = top_k_per_group(counts, ["item_id"], [desc("n_users"), "tag"], k)
    return ranked.select("item_id", "position", "tag", "n_users")


def movie_profiles(
    movies: DataFrame,
    links: DataFrame,
    ratings: DataFrame,
    movie_tags: DataFrame,
    genome_scores: DataFrame,
    genome_tags: DataFrame,
) -> DataFrame:
    """Return every movie with its external ids, rating stats, tagger count and most relevant tag.

    Each source is aggregated to one row per movie before the join.
    """
    tagger_counts = movie_tags.groupBy("item_id").agg(
        count_distinct("user_id").alias("n_taggers")
    )
    top_tag = (
        genome_scores.filter(is_valid_relevance(col("relevance")))
        .join(genome_tags, "tag_id")
        .groupBy("item_id")
        .agg(min_by("tag", struct(-col("relevance"), "tag_id")).alias("top_tag"))
    )
    return (
        with_item_stats(
            select_movie_titles(movies).join(links, "item_id", "left"), ratings
        )
        .join(tagger_counts, "item_id", "left")
        .join(top_tag, "item_id", "left")
        .fillna({"n_taggers": 0})
    )


def side_data_coverage(
    links: DataFrame, movie_tags: DataFrame, named_scores: DataFrame
) -> DataFrame:
    """Return external ids, tag stats and relevance stats for every movie in any of the inputs."""
    tag_stats = movie_tags.groupBy("item_id").agg(
        count("*").alias("n_tag_applications"),
        F.sum(length("tag")).alias("n_tag_characters"),
    )
    score_stats = (
        named_scores.filter(is_valid_relevance(col("relevance")))
        .groupBy("item_id")
        .agg(count("*").alias("n_relevances"), avg("relevance").alias("avg_relevance"))
    )
    coverage = links.join(tag_stats, "item_id", "full").join(
        score_stats, "item_id", "full"
    )
    return coverage.fillna(
        0, ["n_tag_applications", "n_tag_characters", "n_relevances"]
    )
