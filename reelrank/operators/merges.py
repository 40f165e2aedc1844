"""Upserts. Each returns the full merged table, with an ``outcome`` column for every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, greatest, struct, when

from reelrank.operators.ratings import latest_ratings, recency_key
from reelrank.operators.skew import fits_broadcast
from reelrank.schemas import PAIR_COLUMNS
from reelrank.sources.scratch import materialize


def upsert_ratings(current: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Upsert ratings into a table with one row per user-movie pair, keeping the latest rating.

    A batch that is small enough to broadcast is merged without shuffling the table.
    """
    existing = current.select(*PAIR_COLUMNS, recency_key().alias("before"))
    incoming = materialize(
        latest_ratings(new_ratings).select(
            *PAIR_COLUMNS, recency_key().alias("offered")
        )
    )
    if fits_broadcast(incoming):
        matched_keys = existing.join(
            broadcast(incoming), PAIR_COLUMNS, "left_semi"
        ).select(PAIR_COLUMNS)
        inserts = incoming.join(broadcast(matched_keys), PAIR_COLUMNS, "left_anti")
        merged = existing.join(broadcast(incoming), PAIR_COLUMNS, "left").unionByName(
            inserts, True
        )
    else:
        merged = existing.join(incoming, PAIR_COLUMNS, "full")
    merged = merged.withColumn("after", greatest("before", "offered"))
    return merged.select(
        *PAIR_COLUMNS, "after.rating", "after.rated_sec", _upsert_outcome()
    )


def upsert_movies(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert one change per movie into the catalog. A null field keeps the existing value."""
    existing = catalog.select("item_id", struct("title", "genres").alias("before"))
    after = struct(
        *[coalesce(name, f"before.{name}").alias(name) for name in ("title", "genres")]
    )
    merged = existing.join(changes, "item_id", "full").withColumn("after", after)
    return merged.select("item_id", "after.title", "after.genres", _upsert_outcome())


def _upsert_outcome() -> Column:
    return (
        when(col("before").isNull(), "inserted")
        .when(col("after").eqNullSafe(col("before")), "unchanged")
        .otherwise("updated")
        .alias("outcome")
    )
