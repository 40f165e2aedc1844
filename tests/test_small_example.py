"""End-to-end tests from CSV files to recommendations, on data small enough to verify by hand."""

import math

import pytest
from pyspark.sql.functions import col

from reelrank import schemas
from reelrank.functions.catalog import release_year
from reelrank.model import FactorModel
from reelrank.operators.ranking import preview
from reelrank.operators.ratings import union_ratings, cached, rating_pairs
from reelrank.operators.recommend import (
    recommend_for_user,
    recommend_for_users,
    scenarios_for_user,
)
from reelrank.operators.scoring import join_predictions, predict, predict_one
from reelrank.operators.stats import item_stats
from reelrank.sources.csv_files import read_movies, read_ratings
from reelrank.sources.dataset import ratings_from_rows
from tests.support import assert_same_rows

# The titles and ratings are synthetic.
MOVIES_CSV = '''movieId,title,genres
1,"Lantern, The (1990)",Drama|War
2,"""Quiet"" Hour, A (2001)",Comedy
3,Été Rouge (1995),Drama
4,Untitled,(no genres listed)
5,Harbor 2049 (2017),Sci-Fi
'''
RATINGS_CSV = """userId,movieId,rating,timestamp
1,1,4.0,1000000000
1,2,3.0,1000000100
1,3,5.0,1000000200
userId,movieId,rating,timestamp
2,1,5.0,1100000000
2,2,2.0,1100000100
2,3,4.0,1100000200
3,1,3.0,1200000000
3,4,0.5,1200000100
"""


@pytest.fixture
def movies(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(MOVIES_CSV, encoding="utf-8")
    return read_movies(spark, str(tmp_path / "movies.csv"))


@pytest.fixture
def ratings(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(RATINGS_CSV)
    return read_ratings(spark, str(tmp_path / "ratings.csv"))


@pytest.fixture
def context(spark, ratings, movies):
    return (
        union_ratings(ratings, ratings_from_rows(spark, [(0, 1, 5)])),
        movies,
        item_stats(ratings),
    )


@pytest.fixture(scope="module")
def model(spark):
    user_factors = [(0, [2.0, 1.0]), (1, [1.0, 1.0])]
    item_factors = [(1, [2.0, 2.0]), (2, [2.0, 1.0]), (3, [1.0, 3.0]), (4, [2.5, 0.5])]
    return FactorModel(
        spark.createDataFrame(user_factors, schemas.USER_FACTORS),
        spark.createDataFrame(item_factors, schemas.ITEM_FACTORS),
        2,
    )


def test_parses_quoted_titles_and_extracts_release_year(movies):
    rows = (
        movies.orderBy("item_id").select("title", release_year(col("title"))).collect()
    )
    assert rows[1].title == '"Quiet" Hour, A (2001)'
    assert [year for _, year in rows] == [1990, 2001, 1995, None, 2017]


def test_repeated_csv_header_is_skipped(ratings):
    assert_same_rows(
        item_stats(ratings), [(1, 3, 4.0), (2, 2, 2.5), (3, 2, 4.5), (4, 1, 0.5)]
    )


def test_cached_dataframe_is_unpersisted_on_context_exit(ratings):
    with cached(ratings) as cached_df:
        assert cached_df.is_cached and preview(cached_df).count() == 3
    assert not ratings.is_cached


def test_predict_one_is_unclipped_and_empty_for_cold_start(model):
    assert_same_rows(predict_one(model, 0, 4), [(0, 4, 5.5)])
    assert predict_one(model, 0, 5).isEmpty()
    assert predict_one(model, 2, 4).isEmpty()


def test_join_predictions_keeps_duplicate_rating_pairs(spark, model):
    duplicate_ratings = ratings_from_rows(
        spark, [(1, 3, 5.0), (1, 3, 4.5), (2, 3, 1.0)]
    )
    joined = join_predictions(
        duplicate_ratings, predict(model, rating_pairs(duplicate_ratings))
    )
    assert_same_rows(joined, [(1, 3, 5.0, 4.0), (1, 3, 4.5, 4.0)])


@pytest.mark.parametrize(
    ("min_ratings", "expected"), [(1, [4, 2, 3]), (2, [2, 3]), (3, [])]
)
def test_recommendations_exclude_rated_movies_and_break_ties_by_id(
    model, context, min_ratings, expected
):
    single_user_df = recommend_for_user(model, 0, *context, min_ratings=min_ratings)
    assert [
        row.item_id for row in single_user_df.orderBy("position").collect()
    ] == expected
    assert_same_rows(
        recommend_for_users(model, None, *context, min_ratings=min_ratings).filter(
            "user_id = 0"
        ),
        single_user_df,
    )


def test_scenarios_select_top_k_independently_per_threshold(model, context):
    scenarios = scenarios_for_user(model, 0, *context, k=1, thresholds=(1, 2, 3))
    assert_same_rows(scenarios.select("min_ratings", "item_id"), [(1, 4), (2, 2)])
