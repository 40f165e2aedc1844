"""Tests that ALS fits satisfy the normal equations and published recommendations match the model."""

import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from reelrank.model import SOLVERS, AlsParams, FactorModel
from reelrank.operators import training
from reelrank.operators.matrix import rating_matrix
from reelrank.operators.scoring import predict
from reelrank.operators.training import to_implicit_ratings, train_als
from reelrank.sources.dataset import Dataset
from tests import brute_force
from tests.support import assert_same_rows, read_valid_ratings, read, vectors

FAST_ALS_PARAMS = AlsParams(rank=3, max_iter=2)
PARAMETRIZE_SOLVERS = pytest.mark.parametrize("solver", SOLVERS)


def get_user_and_movie_vectors(result):
    pdf = result.to_pandas()
    return [
        vectors(pdf[pdf.side == side].drop(columns="side"))
        for side in ("user", "movie")
    ]


def assert_model_fits_ratings(model, ratings):
    rmse = brute_force.rmse(
        ratings, vectors(model.user_factors), vectors(model.item_factors)
    )
    assert rmse <= 0.65 * ratings.rating.std()


def get_expected_recommendations(model, data_dir, user_ids, min_ratings=25):
    user_vectors = {
        user: vector
        for user, vector in vectors(model.user_factors).items()
        if user in user_ids
    }
    history = read_valid_ratings(data_dir, "ratings")
    movies = read(data_dir, "movies")
    candidates = brute_force.get_eligible_vectors(
        vectors(model.item_factors), history, movies, min_ratings
    )
    return brute_force.brute_force_top_k(
        user_vectors,
        candidates,
        15,
        brute_force.get_rated_pairs(
            read_valid_ratings(data_dir, "ratings", "new_ratings")
        ),
    )


@PARAMETRIZE_SOLVERS
def test_last_solved_factors_satisfy_normal_equations(spark, datasets, solver):
    ratings = read_valid_ratings(datasets["odd"], "ratings")
    model = train_als(
        Dataset(spark, datasets["odd"]).history, replace(FAST_ALS_PARAMS, solver=solver)
    )
    factors = {
        "user_id": vectors(model.user_factors),
        "item_id": vectors(model.item_factors),
    }
    solved_col, fixed_col = (
        ("user_id", "item_id") if model.params["num_blocks"] else ("item_id", "user_id")
    )
    expected = brute_force.solve_least_squares(
        ratings, solved_col, fixed_col, factors[fixed_col], FAST_ALS_PARAMS.rank
    )
    assert factors[solved_col].keys() == expected.keys() and factors[
        fixed_col
    ].keys() == set(ratings[fixed_col])
    assert (
        max(np.abs(factors[solved_col][key] - expected[key]).max() for key in expected)
        < 1e-5
    )


@PARAMETRIZE_SOLVERS
def test_implicit_feedback_weights_observed_and_unobserved_pairs(
    spark, datasets, solver
):
    params = AlsParams(rank=3, max_iter=2, implicit=True, alpha=4.0, solver=solver)
    implicit_ratings = to_implicit_ratings(Dataset(spark, datasets["odd"]).history)
    model = train_als(implicit_ratings, params)
    pairs = implicit_ratings.toPandas()
    factors = {
        "user_id": vectors(model.user_factors),
        "item_id": vectors(model.item_factors),
    }
    solved_col, fixed_col = (
        ("user_id", "item_id") if model.params["num_blocks"] else ("item_id", "user_id")
    )
    design_matrix = np.array(list(factors[fixed_col].values()))
    for key, observed_ids in pairs.groupby(solved_col)[fixed_col]:
        is_observed = np.isin(list(factors[fixed_col]), observed_ids)
        weighted = design_matrix.T * (1 + 4.0 * is_observed)
        expected = np.linalg.solve(
            weighted @ design_matrix + 0.1 * is_observed.sum() * np.eye(3),
            weighted @ is_observed,
        )
        assert factors[solved_col][key] == pytest.approx(expected, abs=1e-5)


def test_hot_key_warns_without_changing_model(spark, monkeypatch):
    ratings = spark.range(900).selectExpr(
        "id % 50 AS user_id",
        "if(id % 3 = 0, id % 7, 99) AS item_id",
        "1D + id % 4 AS rating",
    )
    expected = train_als(ratings, FAST_ALS_PARAMS)
    monkeypatch.setattr(training, "_HOT_RATINGS", 10)
    with pytest.warns(UserWarning, match='600 of 900 ratings.*solver="sums"'):
        actual = train_als(ratings, FAST_ALS_PARAMS)
    assert actual.params == expected.params and actual.params["solver"] == "mllib"
    assert_same_rows(actual.item_factors, expected.item_factors)


def test_salting_hot_users_preserves_sums(spark, datasets):
    history = Dataset(spark, datasets["odd"]).history
    with rating_matrix(history, slice_rows=4) as matrix:
        assert matrix.cells.where("user_id = 2").select("slice").distinct().count() > 4
        sums = matrix.by_movie(history.select("user_id").distinct()).agg(F.sum("total"))
        assert_same_rows(sums, history.groupBy("item_id").agg(F.sum("rating")))


def test_input_partitioning_does_not_change_model(spark, datasets):
    history = Dataset(spark, datasets["odd"]).history
    expected, actual = (
        vectors(train_als(df, FAST_ALS_PARAMS).item_factors)
        for df in (history, history.repartition(5))
    )
    assert all(
        expected[movie] == pytest.approx(actual[movie], abs=1e-6) for movie in expected
    )


def test_scoring_matches_mllib(spark, datasets):
    ratings = Dataset(spark, datasets["odd"]).history.where(
        "user_id BETWEEN 0 AND 99 AND item_id < 999"
    )
    mllib_model = (
        ALS(rank=3, maxIter=2, userCol="user_id", itemCol="item_id")
        .setNumBlocks(2)
        .fit(ratings)
    )
    model = FactorModel(
        mllib_model.userFactors.toDF("user_id", "features"),
        mllib_model.itemFactors.toDF("item_id", "features"),
        3,
    )
    pairs = ratings.select("user_id", "item_id").distinct()
    assert_same_rows(
        predict(model, pairs), mllib_model.transform(pairs), tolerance=1e-5
    )


def test_block_count_grows_only_when_memory_limit_is_exceeded():
    assert training.block_count(6_000_000) == training.block_count(60_000_000)
    assert training.block_count(10**9) * training.MAX_BLOCK_RATINGS >= 10**9


def test_large_fit_cleans_up_intermediate_shuffle_files(spark, monkeypatch):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def get_shuffle_ids():
        return set(tracker.shuffleStatuses().keys().mkString(" ").split())

    monkeypatch.setattr(training, "_LARGE_FIT_RATINGS", 1)
    ratings = spark.range(900).selectExpr(
        "id % 50 user_id", "id % 7 item_id", "1D + id % 4 rating"
    )
    initial_shuffle_ids = get_shuffle_ids()
    model = train_als(ratings, replace(FAST_ALS_PARAMS, max_iter=4))
    deadline = time.monotonic() + 20
    while len(get_shuffle_ids() - initial_shuffle_ids) >= 4:
        assert time.monotonic() < deadline
        time.sleep(0.1)
    assert model.user_factors.count() == 50
