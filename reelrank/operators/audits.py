"""Data quality checks that validate the tables against their documented constraints."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from reelrank.functions.catalog import is_valid_relevance
from reelrank.functions.ratings import invalid_rating_reason
from reelrank.schemas import PAIR_COLUMNS

RATING_COLUMNS = [*PAIR_COLUMNS, "rating", "rated_sec"]


def offending_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows whose rating is not a valid half-star value, with the ``reason``."""
    rows = ratings.select(
        *RATING_COLUMNS, invalid_rating_reason(col("rating")).alias("reason")
    )
    return rows.filter(col("reason").isNotNull())


def rating_audit(ratings: DataFrame) -> DataFrame:
    """Count invalid ratings, null timestamps, exact duplicates and conflicting pairs in one row."""
    reason = invalid_rating_reason(col("rating"))
    row_count = col("count")
    metrics = {
        "n_rows": row_count,
        "n_null_rating": when(reason == "null_rating", row_count),
        "n_off_scale": when(reason == "off_scale", row_count),
        "n_off_step": when(reason == "off_step", row_count),
        "n_null_time": when(col("rated_sec").isNull(), row_count),
        "n_copies": row_count - 1,
    }
    per_pair = (
        ratings.groupBy(RATING_COLUMNS)
        .count()
        .groupBy(PAIR_COLUMNS)
        .agg(
            *[F.sum(metric).alias(name) for name, metric in metrics.items()],
            (F.min("rating") != F.max("rating")).alias("conflicts"),
        )
    )
    return per_pair.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in metrics],
        count_if("conflicts").alias("n_conflicting_pairs"),
    )


def movie_id_problems(
    movies: DataFrame,
    ratings: DataFrame,
    tags: DataFrame,
    links: DataFrame,
    genome: DataFrame,
) -> DataFrame:
    """Check the referential integrity of movie ids and return ``(problem, item_id, n_rows)``.

    Reports ids missing from the catalog, and catalog movies with no link or with neither a rating
    nor a tag. A single aggregation counts every id in every table, which avoids joins.
    """
    child_tables = {"rated": ratings, "tagged": tags, "linked": links, "genome": genome}
    tables = {"listed": movies, **child_tables}
    ids_by_source = reduce(
        DataFrame.union,
        [
            table.select("item_id", lit(name).alias("source"))
            for name, table in tables.items()
        ],
    )
    counts = ids_by_source.groupBy("item_id").agg(
        *[count_if(col("source") == name).alias(name) for name in tables]
    )
    listed = col("listed") > 0
    zero = lit(0).cast("bigint")
    findings = [
        *[
            _build_finding(f"{name}_not_listed", ~listed & (col(name) > 0), col(name))
            for name in child_tables
        ],
        _build_finding("no_link", listed & (col("linked") == 0), zero),
        _build_finding(
            "no_rating_or_tag", listed & (col("rated") + col("tagged") == 0), zero
        ),
    ]
    violations = counts.select("item_id", inline(array(*findings))).filter("applies")
    return violations.select("problem", "item_id", "n_rows")


def genome_density(scores: DataFrame, tags: DataFrame) -> DataFrame:
    """Count each movie's valid, invalid and missing relevance scores, and its unknown tags."""
    joined = scores.join(
        tags.select("tag_id", lit(True).alias("known")), "tag_id", "left"
    )
    is_known = col("known").isNotNull()
    is_valid = is_valid_relevance(col("relevance")).eqNullSafe(True)
    counts = joined.groupBy("item_id").agg(
        count_if(is_known & is_valid).alias("n_valid"),
        count_if(is_known & ~is_valid).alias("n_invalid"),
        (tags.count() - count_if(is_known)).alias("n_missing"),
        count_if(~is_known).alias("n_unknown"),
    )
    return counts.withColumn("is_dense", col("n_invalid") + col("n_missing") == 0)


def _build_finding(problem: str, condition: Column, n_rows: Column) -> Column:
    return struct(
        lit(problem).alias("problem"),
        condition.alias("applies"),
        n_rows.alias("n_rows"),
    )
