"""Tests that physical plans include the optimizations needed for large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, spark_partition_id

from reelrank.model import FactorModel
from reelrank.operators import genres, skew
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.recommend import recommend_for_users
from reelrank.operators.scoring import BatchScorer, with_predictions
from reelrank.operators.skew import HotKeys
from reelrank.plans import all_jobs
from tests.support import assert_same_rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return ratings where one user has a third of the rows and one movie has another third."""
    user_expr = "if(id % 3 = 0, 0, id) AS user_id"
    movie_expr = "if(id % 3 = 1, 0, id) AS item_id"
    return spark.range(0, 60_000, 1, 8).selectExpr(
        user_expr, movie_expr, "rand(1) AS rating"
    )


def test_top_k_limits_groups_before_shuffle(skewed, plan_of):
    assert re.search(
        r"row_number\(\), 15, Partial",
        plan_of(top_k_per_group(skewed, ["user_id"], ["rating"], 15)),
    )


def test_top_k_is_exact_for_large_k(skewed):
    top_k_df = top_k_per_group(skewed, ["user_id"], ["item_id"], 1500).where(
        "user_id = 0"
    )
    assert_same_rows(
        top_k_df.select("position", "item_id"), [(n + 1, 3 * n) for n in range(1500)]
    )


@pytest.mark.parametrize("hot_user", ["7", "null"])
def test_scoring_spreads_duplicate_requests_across_partitions(
    spark, monkeypatch, hot_user
):
    vectors = spark.range(60_000).withColumn("features", array(col("id") % 5 / 2))
    model = FactorModel(
        vectors.toDF("user_id", "features"), vectors.toDF("item_id", "features"), 1
    )
    user_expr = f"if(id % 3 = 0, {hot_user}, id) AS user_id"
    movie_expr = "if(id % 3 = 0, 9, 2 * id) AS item_id"
    requests = spark.range(0, 60_000, 1, 20).selectExpr(user_expr, movie_expr)
    expected = with_predictions(model, requests).toArrow()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 200)

    with settings(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        scored = (
            with_predictions(model, requests)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )

    assert_same_rows(scored.drop_columns("task"), expected)
    assert scored["task"].to_pandas().value_counts().max() < 60_000 / 6


def test_small_batch_skips_size_estimation_and_shuffle_of_large_model(
    spark, monkeypatch, plan_of
):
    vectors = spark.range(60_000).withColumn("features", array(col("id") % 5 / 2))
    model = FactorModel(
        vectors.toDF("user_id", "features"), vectors.toDF("item_id", "features"), 1
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 2000)
    scorer = BatchScorer(model)
    small_batch, large_batch = (
        spark.range(n).selectExpr("nullif(id, 3) AS user_id", "9000 * id AS item_id")
        for n in (20, 999)
    )
    with settings(spark, NO_BROADCAST_CONF):
        with monkeypatch.context() as patch:
            patch.setattr(skew, "_row_bytes", None)
            assert "hashpartitioning" not in plan_of(
                scorer.with_predictions(small_batch)
            )
        for batch in (small_batch, large_batch):
            assert_same_rows(
                scorer.with_predictions(batch), with_predictions(model, batch)
            )


def test_salted_join_balances_groups_and_matches_unsalted_join(spark, skewed):
    names = spark.range(100).selectExpr("id AS user_id", "-id AS name")
    hot_keys = HotKeys(skewed, "user_id", 1000)
    salted_df = hot_keys.split(skewed, "item_id")
    assert (
        salted_df.groupBy(hot_keys.join_keys).count().agg(F.max("count")).first()[0]
        < 1200
    )
    assert_same_rows(
        salted_df.join(hot_keys.replicate(names), hot_keys.join_keys).drop(
            "slice", "n_slices"
        ),
        skewed.join(names, "user_id"),
    )


@pytest.mark.parametrize(("heap_mb", "is_broadcast"), [(750, False), (4000, True)])
def test_lookup_broadcasts_only_when_table_fits_in_heap(
    spark, monkeypatch, plan_of, heap_mb, is_broadcast
):
    monkeypatch.setattr(skew, "heap_bytes", lambda _: heap_mb * 2**20)
    lookup_df = spark.range(200_000).withColumn("double", 2 * col("id"))
    joined = skew.lookup(spark.range(199_999, 200_001), (lookup_df, "id"), how="left")
    assert ("BroadcastExchange" in plan_of(joined)) == is_broadcast
    assert_same_rows(joined, [(199_999, 399_998), (200_000, None)])


def test_genre_trends_scale_partitions_with_rating_count(
    spark, skewed, monkeypatch, plan_of
):
    monkeypatch.setattr(genres, "_RATINGS_PER_TASK", 3000)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    movies = spark.range(60_000).selectExpr("id AS item_id", "'Drama|War' AS genres")
    trends = genres.genre_trends(skewed.withColumn("rated_sec", col("item_id")), movies)
    for key in ("user_id", "item_id"):
        assert re.search(rf"hashpartitioning\({key}#.*, 20\)", plan_of(trends))
    expected = [(genre, 1970, 60_000, 40_001, 1.0) for genre in ("Drama", "War")]
    assert_same_rows(trends.drop("avg_rating"), expected)


def test_genre_profiles_salt_hot_users(spark, plan_of):
    ratings = spark.range(300_000).selectExpr(
        "id div 299999 AS user_id", "id % 2 AS item_id", "3D AS rating"
    )
    movies = spark.range(1).selectExpr("id AS item_id", "'Drama' AS genres")
    profiles = genres.user_genre_profiles(ratings, movies)
    assert re.search(r"hashpartitioning\(user_id#\w+, slice#", plan_of(profiles))
    assert_same_rows(profiles, [(0, "Drama", 150_000, 3.0, 150_000 / 299_999)])


def test_title_lookup_avoids_shuffle_for_large_candidate_pool(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    vectors = spark.range(1, 500).selectExpr("id", "array(float(id)) AS features")
    model = FactorModel(
        vectors.toDF("user_id", "features"), vectors.toDF("item_id", "features"), 1
    )
    movies = vectors.selectExpr("id AS item_id", "string(id) AS title")
    stats = vectors.selectExpr("id AS item_id", "30L AS n_ratings", "3D AS avg_rating")
    rated_pairs = vectors.selectExpr("id AS user_id", "499L AS item_id")
    recommendations = recommend_for_users(model, None, rated_pairs, movies, stats, k=1)
    assert "hashpartitioning" not in plan_of(recommendations)
    assert_same_rows(
        recommendations,
        [(user, 1, 498, "498", 498.0 * user, 30) for user in range(1, 500)],
    )


def test_only_rare_keys_use_shuffle_lookup(spark, skewed, monkeypatch):
    counts = skewed.groupBy("item_id").count()
    fallback_dfs = []
    original_lookup = skew.lookup
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(
        skew,
        "lookup",
        lambda *args: fallback_dfs.append(args[0]) or original_lookup(*args),
    )
    actual = skew.lookup_by_demand(skewed, counts, "item_id", "count")
    assert_same_rows(actual, skewed.join(counts, "item_id"))
    assert [df.count() for df in fallback_dfs] == [39_999]
