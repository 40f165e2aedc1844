"""Jobs that generate recommendations from the stored model without retraining.

A movie is eligible if it is in the catalog, has a factor vector and has at least ``min_ratings``
rows in the rating history. It is never recommended to a user who rated it in the history or in the
new ratings feed. Set ``model_dir`` to use a model saved by a training job.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelrank.defaults import (
    GENRES,
    TOP_N,
    MIN_RATINGS,
    NEW_USER_ID,
    RECALL,
    RECENT_SINCE,
    REG_PARAM,
    MIN_RATINGS_THRESHOLDS,
)
from reelrank.operators import list_quality, recommend
from reelrank.operators.catalog import filter_genres, filter_movies, filter_recent
from reelrank.operators.least_squares import fold_in_users
from reelrank.operators.ratings import raters
from reelrank.operators.skew import lookup
from reelrank.operators.stats import item_stats
from reelrank.sources.dataset import Dataset
from reelrank.sources.recommendations import read_recommendations, write_recommendations
from reelrank.sources.scratch import materialize, resolve_output_folder
from reelrank.sources.tables import publish_table

_BASE_LIST_COLUMNS = ["user_id", "position", "item_id", "prediction"]


def recommend_one_user(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    user_id: int = NEW_USER_ID,
    genres: Sequence[str] = (),
    since: int | None = None,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return one user's top-k unrated movies, optionally filtered by genre or rating recency."""
    data = Dataset(spark, data_dir)
    rated, movies, stats = _load_recommendation_inputs(data)
    candidates = filter_movies(movies, data.history, genres, since)
    return recommend.recommend_for_user(
        data.stored_model(model_dir), user_id, rated, candidates, stats, k, min_ratings
    )


def publish_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
    format: str = "parquet",
) -> DataFrame:
    """Publish exact top-k recommendations for all users, fully replacing the previous table."""
    data = Dataset(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/recommendations"
    recs = recommend.recommend_for_users(
        data.stored_model(model_dir),
        None,
        *_load_recommendation_inputs(data),
        k,
        min_ratings,
    )
    write_recommendations(recs, path, format)
    return read_recommendations(spark, path, format)


def approx_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
    recall: float = RECALL,
) -> DataFrame:
    """Return each user's approximate top-k movies, with search depth set by target ``recall``."""
    data = Dataset(spark, data_dir)
    model = data.stored_model(model_dir)
    recs = recommend.recommend_for_users(
        model, None, *_load_recommendation_inputs(data), k, min_ratings, recall
    )
    return recs.select(_BASE_LIST_COLUMNS)


def recommend_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = TOP_N,
    thresholds: Sequence[int] = MIN_RATINGS_THRESHOLDS,
) -> DataFrame:
    """Return one top-k list per minimum rating count for each user with new ratings."""
    data = Dataset(spark, data_dir)
    return recommend.recommend_scenarios(
        data.stored_model(model_dir),
        data.arrivals,
        *_load_recommendation_inputs(data),
        k,
        thresholds,
    )


def recommend_by_genre(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    genres: Sequence[str] = GENRES,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return each user's top-k unrated movies within the given genres."""
    data = Dataset(spark, data_dir)
    rated, movies, stats = _load_recommendation_inputs(data)
    candidates = filter_genres(movies, genres)
    return recommend.recommend_for_users(
        data.stored_model(model_dir), None, rated, candidates, stats, k, min_ratings
    )


def recommend_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    since: int = RECENT_SINCE,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return each user's top-k unrated movies among those recently rated by any user."""
    data = Dataset(spark, data_dir)
    rated, movies, stats = _load_recommendation_inputs(data)
    recent_movies = filter_recent(movies, data.history, since)
    return recommend.recommend_for_users(
        data.stored_model(model_dir), None, rated, recent_movies, stats, k, min_ratings
    )


def recommend_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Recommend to users with new ratings, falling back to mean rating for cold-start users."""
    data = Dataset(spark, data_dir)
    model = data.stored_model(model_dir)
    return recommend.recommend_with_fallback(
        model, data.arrivals, *_load_recommendation_inputs(data), k, min_ratings
    )


def recommend_without_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
    reg_param: float = REG_PARAM,
) -> DataFrame:
    """Fold in the feed's cold-start users, publish their factors and return recommendations."""
    data = Dataset(spark, data_dir)
    model, (rated, movies, stats) = data.stored_model(
        model_dir
    ), _load_recommendation_inputs(data)
    cold_users = raters(data.arrivals).join(model.user_factors, "user_id", "left_anti")
    cold_user_ratings = materialize(lookup(rated, (materialize(cold_users), "user_id")))
    factors = fold_in_users(model, cold_user_ratings, reg_param)
    factors = publish_table(
        factors, f"{resolve_output_folder(spark, out_dir)}/new_user_factors"
    )
    fold_in_model = replace(model, user_factors=factors)
    recs = recommend.recommend_for_users(
        fold_in_model, None, cold_user_ratings, movies, stats, k, min_ratings
    )
    return recs.select(_BASE_LIST_COLUMNS)


def rank_requested_movies(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = TOP_N
) -> DataFrame:
    """Rank each user's requested movies by predicted rating and return the top k."""
    data = Dataset(spark, data_dir)
    return recommend.rank_shortlists(
        data.stored_model(model_dir), data.table("score_requests"), data.movies, k
    )


def movie_audiences(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return each eligible movie's top-k users by predicted rating, excluding its raters."""
    data = Dataset(spark, data_dir)
    return recommend.movie_audiences(
        data.stored_model(model_dir), *_load_recommendation_inputs(data), k, min_ratings
    )


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Explain each recommendation for the feed's users with the most similar movie they liked."""
    data = Dataset(spark, data_dir)
    model = data.stored_model(model_dir)
    recs = recommend.recommend_for_users(
        model, data.arrivals, *_load_recommendation_inputs(data), k, min_ratings
    )
    return recommend.explain_lists(model, recs, data.all_ratings)


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = TOP_N,
    thresholds: Sequence[int] = MIN_RATINGS_THRESHOLDS,
) -> DataFrame:
    """Evaluate recommendations built from the history alone against held-out likes."""
    data = Dataset(spark, data_dir)
    model = data.stored_model(model_dir)
    history = data.history
    likes = list_quality.held_out_liked_pairs(history, data.arrivals)
    likes = materialize(likes.join(model.user_factors, "user_id", "left_semi"))
    recs = recommend.recommend_scenarios(
        model, likes, history, data.movies, item_stats(history), k, thresholds
    )
    return list_quality.ranking_metrics(recs, likes, thresholds, k)


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Count how often each eligible movie is recommended, to reveal over- and underexposure."""
    data = Dataset(spark, data_dir)
    model, (rated, movies, stats) = data.stored_model(
        model_dir
    ), _load_recommendation_inputs(data)
    candidates = materialize(
        recommend.eligible_movies(model, movies, stats, min_ratings)
    )
    return list_quality.compute_movie_exposure(
        recommend.top_k_unrated(model.user_factors, candidates, rated, k), candidates
    )


def threshold_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = TOP_N,
    low: int = MIN_RATINGS_THRESHOLDS[0],
    high: int = MIN_RATINGS_THRESHOLDS[1],
) -> DataFrame:
    """Measure how each user's recommendations change when the minimum rating count is raised."""
    if low >= high:
        raise ValueError(f"low must be below high, not {low} and {high}")
    data = Dataset(spark, data_dir)
    model = data.stored_model(model_dir)
    recs = recommend.recommend_scenarios(
        model, None, *_load_recommendation_inputs(data), k, (low, high)
    )
    return list_quality.threshold_impact(recs, model.user_factors, low, high)


def _load_recommendation_inputs(
    data: Dataset,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the ratings to exclude, the movie catalog and per-movie stats from the history."""
    return data.all_ratings, data.movies, item_stats(data.history)
