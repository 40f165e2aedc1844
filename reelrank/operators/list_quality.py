"""Aggregate metrics for recommendation lists: accuracy, exposure and threshold sensitivity."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    inline,
    least,
    lit,
    log2,
    size,
    struct,
    when,
)

from reelrank.operators.ratings import liked_pairs, rating_pairs
from reelrank.operators.skew import prefilter_by_keys
from reelrank.schemas import PAIR_COLUMNS
from reelrank.sources.scratch import materialize


def held_out_liked_pairs(history: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Return the user-movie pairs liked in ``new_ratings`` and never rated in ``history``."""
    liked = materialize(liked_pairs(new_ratings))
    already_rated = rating_pairs(
        prefilter_by_keys(history, liked, "user_id")
    ).distinct()
    return liked.join(already_rated, PAIR_COLUMNS, "left_anti")


def ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, thresholds: Sequence[int], k: int
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for each ``min_ratings``, averaged over users.

    ``relevant`` must hold distinct pairs. All its users count, even those with no recommendations.
    """
    discounted_gain = 1 / log2(col("position") + 1)
    ideal_dcgs = list(
        accumulate(1 / math.log2(position + 1) for position in range(1, k + 1))
    )
    ideal_dcg = element_at(lit(ideal_dcgs), least("n_relevant", lit(k)).cast("int"))
    thresholds = sorted(set(thresholds))

    def aggregate_hits(threshold: int) -> Column:
        matches_threshold = col("min_ratings") == threshold
        return struct(
            count_if(matches_threshold).alias("hits"),
            F.sum(when(matches_threshold, discounted_gain)).alias("gain"),
        )

    def average_metrics(index: int, threshold: int) -> Column:
        hits, dcg = (
            coalesce(col("tallies")[index][name], lit(0)) for name in ("hits", "gain")
        )
        return struct(
            lit(threshold).alias("min_ratings"),
            count("*").alias("n_users"),
            avg(hits / k).alias(f"precision_at_{k}"),
            avg(hits / col("n_relevant")).alias(f"recall_at_{k}"),
            avg(dcg / ideal_dcg).alias(f"ndcg_at_{k}"),
        )

    relevant_counts = relevant.groupBy("user_id").agg(count("*").alias("n_relevant"))
    hit_stats = array(*map(aggregate_hits, thresholds)).alias("tallies")
    per_user = relevant_counts.join(
        recommendations.join(relevant, PAIR_COLUMNS).groupBy("user_id").agg(hit_stats),
        "user_id",
        "left",
    )
    metric_rows = array(
        *[
            average_metrics(index, threshold)
            for index, threshold in enumerate(thresholds)
        ]
    )
    return per_user.agg(metric_rows.alias("rows")).select(inline("rows"))


def compute_movie_exposure(
    recommendations: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each candidate movie's list count, first-position count and mean position."""
    exposure = recommendations.groupBy("item_id").agg(
        count("*").alias("n_lists"),
        count_if(col("position") == 1).alias("n_first"),
        avg("position").alias("avg_position"),
    )
    all_movies = candidates.select("item_id", "n_ratings").join(
        exposure, "item_id", "left"
    )
    return all_movies.fillna({"n_lists": 0, "n_first": 0})


def threshold_impact(
    recommendations: DataFrame, users: DataFrame, low: int, high: int
) -> DataFrame:
    """Compare each user's lists at two values of ``min_ratings``: lengths, overlap, mean scores."""
    conditions = {
        threshold: col("min_ratings") == threshold for threshold in (low, high)
    }
    # Each user has only two lists, so the collected set stays small.
    per_user = recommendations.groupBy("user_id").agg(
        *[
            count_if(conditions[threshold]).cast("int").alias(f"n_{threshold}")
            for threshold in conditions
        ],
        (count("*") - size(collect_set("item_id"))).cast("int").alias("n_shared"),
        *[
            avg(when(conditions[threshold], col("prediction"))).alias(
                f"avg_prediction_{threshold}"
            )
            for threshold in conditions
        ],
    )
    all_users = users.select("user_id").join(per_user, "user_id", "left")
    return all_users.fillna(0, [f"n_{low}", f"n_{high}", "n_shared"])
