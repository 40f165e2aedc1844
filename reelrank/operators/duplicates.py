"""Detection of duplicate catalog entries by fuzzy title matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length

from reelrank.functions.text import parse_name_and_year, normalize_tag
from reelrank.operators.graph import connected_components
from reelrank.operators.skew import lookup
from reelrank.operators.stats import with_item_stats
from reelrank.sources.scratch import materialize


def duplicate_movies(movies: DataFrame) -> DataFrame:
    """Return ``(item_id, title, group_id)`` for each movie that matches another.

    Two movies match if they have the same year and their normalized names are within Levenshtein
    distance 1. Groups are the connected components of the matches, and ``group_id`` is the group's
    minimum ``item_id``.
    """
    name, year = parse_name_and_year(col("plain"))
    normalized = movies.select("item_id", normalize_tag(col("title")).alias("plain"))
    titles = materialize(
        normalized.select("item_id", name.alias("name"), year.alias("year"))
    )
    titles = titles.filter("year != ''")
    names = _filter_match_candidates(
        titles.groupBy("year", "name").agg(F.min("item_id").alias("item_id"))
    )
    edges = _build_edges_to_min_id(titles, ["year", "name"]).union(
        _build_edges_to_min_id(_generate_edit_keys(names), ["gap"])
    )
    components = materialize(connected_components(edges))
    groups = materialize(
        components.groupBy("component").agg(F.min("node").alias("group_id"))
    )
    members = lookup(components, (groups, "component")).selectExpr(
        "node AS item_id", "group_id"
    )
    return movies.select("item_id", "title").join(members, "item_id")


def add_group_rating_counts(duplicates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each movie's ``n_ratings``, and the total for its group as ``n_group_ratings``."""
    counts = materialize(with_item_stats(duplicates, ratings).drop("avg_rating"))
    totals = counts.groupBy("group_id").agg(F.sum("n_ratings").alias("n_group_ratings"))
    return lookup(counts, (totals, "group_id")).select(
        *counts.columns, "n_group_ratings"
    )


def _filter_match_candidates(names: DataFrame) -> DataFrame:
    """Keep the names whose length is within 1 of another name from the same year.

    This blocking step removes most very long names, which rarely have such a candidate.
    """
    with_length = materialize(names.withColumn("size", length("name")))
    blocking_keys = with_length.selectExpr(
        "year", "explode(sequence(size - 1, size + 1)) AS size"
    )
    blocks = materialize(
        blocking_keys.groupBy("year", "size").count().filter("count > 1")
    )
    return lookup(with_length, (blocks, ["year", "size"]))


def _generate_edit_keys(names: DataFrame) -> DataFrame:
    """Generate a hash key for each substitution or insertion position in a name.

    Two names from the same year are within one edit if and only if they share a ``gap`` key, which
    avoids pairwise comparison.
    """
    positions = names.withColumn("cut", expr("explode(sequence(0, 2 * length(name)))"))
    prefix_and_suffix = "left(name, cut DIV 2), substr(name, (cut + 1) DIV 2 + 1)"
    key_expr = (
        f"unhex(sha1(concat_ws(':', year, cut DIV 2, {prefix_and_suffix}))) AS gap"
    )
    return materialize(positions.selectExpr("item_id", key_expr))


def _build_edges_to_min_id(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Build an edge from each movie to the minimum id with the same key, skipping unique keys."""
    groups = df.groupBy(key_cols).agg(
        F.min("item_id").alias("target"), count("*").alias("n")
    )
    min_ids = materialize(groups.filter("n > 1").drop("n"))
    return lookup(df, (min_ids, key_cols)).selectExpr("item_id AS source", "target")
