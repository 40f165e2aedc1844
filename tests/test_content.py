"""Tests for content-based models: a movie's own label must not leak into its prediction."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelrank import schemas
from reelrank.model import AlsParams
from reelrank.operators.content import (
    predict_genres,
    predict_mean_ratings,
    predict_with_side_data,
)
from reelrank.operators.ridge import FOLDS, fit_ridge, to_sparse_rows, with_folds
from reelrank.plans import all_jobs
from reelrank.session import local_table
from reelrank.sources.dataset import Dataset, ratings_from_rows
from tests.brute_force import brute_force_top_k
from tests.support import assert_same_rows

FAST_ALS_PARAMS = AlsParams(rank=2, max_iter=1)


def test_ridge_predictions_are_out_of_fold(spark):
    rng = np.random.default_rng(0)
    features = rng.random((30, 5)) * (rng.random((30, 5)) < 0.6)
    targets = rng.random((30, 2))
    entries = [(*index, value) for index, value in np.ndenumerate(features)]
    entries = local_table(spark, entries, "item_id INT, feature INT, value DOUBLE")
    vectors_df, n_features = to_sparse_rows(entries)
    labels_df = local_table(
        spark, enumerate(targets.tolist()), "item_id INT, targets ARRAY<DOUBLE>"
    )
    examples_df = with_folds(vectors_df.join(labels_df, "item_id"), col("item_id") < 25)
    prediction_col = fit_ridge(
        examples_df, n_features, 2, penalty=0.5, tolerance=1e-9
    ).predict_unseen()
    _, folds, predictions = zip(
        *sorted(examples_df.select("item_id", "fold", prediction_col).collect())
    )

    assert set(folds[:25]) == set(range(FOLDS)) and set(folds[25:]) == {FOLDS}
    design = np.hstack([np.ones((30, 1)), features])
    for row in range(30):
        train_rows = [i for i in range(25) if folds[i] != folds[row]]
        regularized_gram = design[train_rows].T @ design[train_rows] + np.diag(
            [0] + [0.5] * 5
        )
        assert predictions[row] == pytest.approx(
            design[row]
            @ np.linalg.solve(
                regularized_gram, design[train_rows].T @ targets[train_rows]
            )
        )


def test_rarest_of_300_genres_affects_prediction(spark):
    common_genres = "|".join(f"genre {n}" for n in range(299))
    catalog = [
        (n, "A", common_genres + "|rare" * (n in (1, 2, 3, 20))) for n in range(1, 22)
    ]
    history = [(user, n, 5 if n < 4 else 2) for user in range(6) for n in range(1, 20)]
    result_df = predict_with_side_data(
        ratings_from_rows(spark, history),
        local_table(spark, catalog, schemas.MOVIES),
        local_table(spark, [], schemas.GENOME_SCORES),
        ratings_from_rows(spark, [(9, 20, 0), (9, 21, 0)]),
        FAST_ALS_PARAMS,
    )
    predictions = {row.item_id: row.prediction for row in result_df.collect()}
    assert predictions[20] > predictions[21] + 1


def test_genre_unique_to_a_movie_is_never_predicted_for_it(spark):
    movies_df = spark.createDataFrame(
        [(1, "A", "War"), (2, "B", "Drama"), (3, "C", None)], schemas.MOVIES
    )
    scores_df = spark.createDataFrame(
        [(1, 1, 1.0), (2, 2, 1.0), (3, 1, 0.9), (3, 2, None)], schemas.GENOME_SCORES
    )
    assert_same_rows(
        predict_genres(movies_df, scores_df),
        [(1, True, "Drama"), (2, True, "War"), (3, False, "War")],
    )


def test_fitting_genres_in_batches_gives_same_predictions(spark, datasets):
    data = Dataset(spark, datasets["sf0.001"])
    inputs = data.movies, data.table("genome_scores")
    assert_same_rows(
        predict_genres(*inputs, weights_per_fit=900), predict_genres(*inputs)
    )


def test_single_training_example_is_excluded_from_its_own_prediction(spark):
    scores_df = spark.createDataFrame(
        [(1, 1, 0.2), (2, 1, 0.9), (3, 1, 7.0)], schemas.GENOME_SCORES
    )
    ratings_df = ratings_from_rows(spark, [(1, 1, 4.0)] * 25 + [(1, 2, 1.0)])
    expected = [(1, 25, 4.0, None), (2, 1, 1.0, 4.0), (3, 0, None, 4.0)]
    assert_same_rows(predict_mean_ratings(scores_df, ratings_df), expected)
    assert_same_rows(
        predict_mean_ratings(scores_df, ratings_df, 26),
        [(*row[:3], None) for row in expected],
    )
