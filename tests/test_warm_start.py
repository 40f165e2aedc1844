"""Tests that a warm start matches reference ALS at any block size and shuffles little per iteration."""

from contextlib import suppress
from itertools import count

import pytest
from pyspark.errors import ArrayIndexOutOfBoundsException

from reelrank.model import AlsParams
from reelrank.operators import user_blocks
from reelrank.operators.least_squares import warm_start
from tests import brute_force
from tests.support import vectors


def create_initial_vectors(spark, n_movies, rank):
    features = (
        f"transform(sequence(1, {rank}), i -> float(sin(id * i + i))) AS features"
    )
    return spark.range(n_movies).selectExpr("id AS item_id", features)


def measure_shuffle_bytes(spark, job):
    shuffle_statuses = (
        spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    )
    initial_shuffle_ids = set(shuffle_statuses.keys().mkString(" ").split())
    total_bytes = 0
    job()
    for shuffle_id in (
        set(shuffle_statuses.keys().mkString(" ").split()) - initial_shuffle_ids
    ):
        shuffle_status = shuffle_statuses.get(int(shuffle_id))
        for map_status in filter(
            None,
            shuffle_status.get().mapStatuses() if shuffle_status.isDefined() else [],
        ):
            with suppress(ArrayIndexOutOfBoundsException):
                for partition_id in count():
                    total_bytes += map_status.getSizeForBlock(partition_id)
    return total_bytes


def test_iteration_shuffles_less_than_two_vectors_per_rating(spark):
    ratings = spark.range(12_000).selectExpr(
        "pmod(xxhash64(id), 2000) AS user_id",
        "id % 3000 AS item_id",
        "1D + id % 7 / 2 AS rating",
    )
    initial_factors = create_initial_vectors(spark, 3000, 8)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: warm_start(ratings, initial_factors, 8, max_iter=4, tolerance=-1)
    )
    # Packing the ratings and the final user solve may shuffle as much as one extra iteration.
    assert 0 < shuffle_bytes < (4 + 1) * 12_000 * 2 * 64


def test_warm_start_with_small_blocks_matches_reference_als(spark, monkeypatch):
    limits = {"_MAX_BLOCK_RATINGS": 300, "_MAX_BLOCK_SUMS": 600, "_FEW_RATERS": 2}
    for name, value in (limits | {"_IDS_AT_ONCE": 7, "_CELLS_AT_ONCE": 20}).items():
        monkeypatch.setattr(user_blocks, name, value)
    ratings = spark.range(3000).selectExpr(
        "if(id % 5 = 0, -7, pmod(xxhash64(id), 300) * 9999999999) AS user_id",
        "if(id % 3 = 0, 4, pmod(xxhash64(id, 1), 200)) AS item_id",
        "if(id % 1000 = 0, 3.7D, 1 + id % 8 / 2) AS rating",
    )
    initial_factors = create_initial_vectors(spark, 150, 3)
    with user_blocks.user_blocks(ratings, AlsParams(rank=3)) as blocks:
        assert (blocks.n_user_blocks, blocks.n_movie_blocks) == (10, 4)

    model, rmse_history = warm_start(
        ratings, initial_factors, 3, max_iter=3, tolerance=-1
    )

    ratings_pdf = ratings.toPandas()
    movie_vectors = vectors(initial_factors)
    assert len(rmse_history) == 3
    for rmse in rmse_history:
        user_vectors = brute_force.solve_least_squares(
            ratings_pdf, "user_id", "item_id", movie_vectors, 3
        )
        movie_vectors = brute_force.solve_least_squares(
            ratings_pdf, "item_id", "user_id", user_vectors, 3
        )
        assert rmse == pytest.approx(
            brute_force.rmse(ratings_pdf, user_vectors, movie_vectors), abs=1e-9
        )
    for factors_df, expected in (
        (model.user_factors, user_vectors),
        (model.item_factors, movie_vectors),
    ):
        actual = vectors(factors_df)
        assert actual.keys() == expected.keys()
        assert all(
            actual[key] == pytest.approx(expected[key], abs=1e-9) for key in actual
        )
