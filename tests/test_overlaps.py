"""Tests that skew mitigation in joins on shared movies does not change the results."""

import numpy as np
import pytest
from reelrank.operators.co_rated import find_co_rated_movies
from reelrank.operators.genome import top_tags_by_user
from reelrank.operators.like_minded import find_similar_users
from reelrank.operators.skew import by_tile
from reelrank.plans import expected_sql
from reelrank.plans.reports import jobs as reports
from reelrank.sources.dataset import Dataset
from tests.support import assert_same_rows, run_sql, write_dataset


def test_top_tags_with_salted_users_match_reference_sql(spark, datasets):
    dataset = Dataset(spark, datasets["odd"])
    actual = top_tags_by_user(
        dataset.history,
        dataset.table("genome_scores"),
        dataset.table("genome_tags"),
        tile_values=70,
    )
    assert_same_rows(
        actual, run_sql(dataset.folder, expected_sql(reports.user_taste_tags))
    )


def test_similar_users_match_on_a_single_shared_movie(spark):
    schema = "user_id BIGINT, item_id BIGINT, rating DOUBLE"
    history = spark.createDataFrame(
        [(1, 10, 4.0), (1, 10, 5.0), (2, 10, 1.0), (3, 11, 3.0)], schema
    )
    new_ratings = spark.createDataFrame([(0, 10, 4.0), (1, 11, 3.0)], schema)
    assert_same_rows(
        find_similar_users(history, new_ratings, min_common=1),
        [(0, 1, 1, 1, 0.5), (0, 2, 2, 1, 3.0)],
    )


def spy_on_tile_array_lengths(monkeypatch, module):
    """Return a list that records the total length of each array column ``module`` passes to ``by_tile``."""
    array_lengths = []

    def by_tile_spy(df, tasks):
        size_exprs = [
            f"sum(size({name}))"
            for name, dtype in df.dtypes
            if dtype.startswith("array")
        ]
        array_lengths.extend(df.selectExpr(*size_exprs).first() if size_exprs else [])
        return by_tile(df, tasks)

    monkeypatch.setattr(module, "by_tile", by_tile_spy)
    return array_lengths


def generate_dense_ratings(n_users, n_movies):
    ratings = np.random.default_rng(0).integers(1, 11, (n_users, n_movies)) / 2
    return [(*pair, rating, 0) for pair, rating in np.ndenumerate(ratings)]


def test_co_rated_movies_with_different_rater_counts_break_ties_by_id(spark, tmp_path):
    raters_by_movie = {1: range(25), 2: [0, 1, *range(100, 198)]}
    raters_by_movie |= {n: [n, *range(100 * n, 100 * n + 24)] for n in range(3, 8)}
    rows = [
        (user, movie, 3.0, 0)
        for movie, users in raters_by_movie.items()
        for user in users
    ]
    actual = find_co_rated_movies(
        Dataset(spark, write_dataset(tmp_path, ratings=rows)).history, k=1
    )
    assert_same_rows(actual.filter("item_id = 1"), [(1, 1, 2, 2, 0.04)])
