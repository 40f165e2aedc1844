"""Tests that graph algorithms converge on long chains, where a fixed iteration limit would fail."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelrank.operators.graph import (
    connected_components,
    find_k_core,
    summarize_rating_components,
)
from reelrank.sources.dataset import ratings_from_rows
from tests.support import assert_same_rows, settings


def test_long_chain_is_one_connected_component(spark):
    chain = [(user, user + step, 3.0) for user in range(5000) for step in (0, 1)]
    ratings_df = ratings_from_rows(
        spark, [*chain, (9000, 9001, 1.0), (9001, 9000, 1.0)]
    )
    assert_same_rows(
        summarize_rating_components(ratings_df),
        [(0, 5000, 5001, 10_000), (9000, 1, 1, 1), (9001, 1, 1, 1)],
    )


def test_finds_components_spanning_many_small_chunks(spark):
    edges_df = (
        spark.range(300)
        .filter("id != 99")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        components_df = connected_components(edges_df, batches_per_chunk=1)
    node_ranges_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert_same_rows(node_ranges_df.drop("component"), [(0, 99, 100), (100, 300, 201)])


def test_k_core_prunes_entire_dangling_chain(spark):
    biclique = [(user, movie, 3.0) for user in (-1, -2) for movie in (-1, 0)]
    chain = [(user, user + step, 3.0) for user in range(12) for step in (0, 1)]
    core_df = find_k_core(
        ratings_from_rows(spark, biclique * 2 + chain), min_raters=2, min_movies=2
    )
    assert_same_rows(
        core_df, [("user", -1, 2), ("user", -2, 2), ("movie", -1, 2), ("movie", 0, 2)]
    )
