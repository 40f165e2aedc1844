"""Tests that a trained model can be served from its saved directory alone."""

import pytest

from reelrank.model import AlsParams
from reelrank.plans.lists.jobs import recommend_one_user
from reelrank.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, read_valid_ratings, read, vectors

FAST_ALS_PARAMS = AlsParams(rank=3, max_iter=2)
RECOMMENDATION_COLUMNS = ["user_id", "position", "item_id", "prediction"]


@pytest.mark.parametrize("genres", [(), ("Drama", "Comedy")])
@pytest.mark.parametrize("since", [None, 1_733_011_200])
def test_single_user_filters_apply_separately_and_combined(
    spark, datasets, genres, since
):
    data_dir = datasets["sf0.01"]
    history, movies = read_valid_ratings(data_dir, "ratings"), read(data_dir, "movies")
    if genres:
        movies = movies[
            [bool(set(genres) & set((g or "").split("|"))) for g in movies.genres]
        ]
    if since:
        movies = movies[
            movies.item_id.isin(history[history.rated_sec >= since].item_id)
        ]
    candidates = brute_force.get_eligible_vectors(
        vectors(read(data_dir, "item_factors")), history, movies
    )
    user_vectors = {0: vectors(read(data_dir, "user_factors"))[0]}
    rated_pairs = brute_force.get_rated_pairs(
        read_valid_ratings(data_dir, "ratings", "new_ratings")
    )
    actual = recommend_one_user(spark, data_dir, genres=genres, since=since).select(
        RECOMMENDATION_COLUMNS
    )
    assert_same_rows(
        actual, brute_force.brute_force_top_k(user_vectors, candidates, 15, rated_pairs)
    )
