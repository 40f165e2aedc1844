"""Jobs that score user-movie pairs with the stored model and evaluate its prediction error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.defaults import NEW_USER_ID, MIN_RATINGS_THRESHOLDS
from reelrank.operators import evaluation, scoring
from reelrank.operators.catalog import (
    attach_titles,
    select_movie_titles,
    get_unrated_pairs,
)
from reelrank.sources.dataset import Dataset
from reelrank.sources.models import load_model, save_model
from reelrank.sources.scratch import resolve_output_folder


def unrated_movies(
    spark: SparkSession, data_dir: str, *, user_id: int = NEW_USER_ID
) -> DataFrame:
    """Build scoring requests that pair one user with every catalog movie they have not rated."""
    data = Dataset(spark, data_dir)
    return get_unrated_pairs(
        user_id, select_movie_titles(data.movies), data.all_ratings
    )


def predict_one_rating(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    user_id: int = NEW_USER_ID,
    item_id: int = 500,
) -> DataFrame:
    """Predict one user's rating of one movie. Return no rows if either is not in the model."""
    data = Dataset(spark, data_dir)
    prediction = scoring.predict_one(data.stored_model(model_dir), user_id, item_id)
    return attach_titles(prediction, data.movies, "left").select(
        "user_id", "item_id", "title", "prediction"
    )


def score_with_reloaded_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Save the stored factors as a model, reload it and score each distinct requested pair."""
    data = Dataset(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/model"
    save_model(data.stored_model(), path, "overwrite" if overwrite else "error")
    return scoring.predict(
        load_model(spark, path), data.table("score_requests").distinct()
    )


def prediction_errors(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each rating with the stored model's prediction and the squared error."""
    data = Dataset(spark, data_dir)
    return evaluation.prediction_errors(data.stored_model(model_dir), data.history)


def requested_pair_errors(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare the predictions for requested pairs with their actual ratings."""
    data = Dataset(spark, data_dir)
    predictions = scoring.predict(
        data.stored_model(model_dir), data.table("score_requests")
    )
    return evaluation.served_errors(predictions, data.all_ratings)


def stored_model_rmse(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's RMSE and prediction coverage on the rating history."""
    data = Dataset(spark, data_dir)
    return evaluation.rmse(data.stored_model(model_dir), data.history)


def rmse_by_support(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    thresholds: Sequence[int] = MIN_RATINGS_THRESHOLDS,
) -> DataFrame:
    """Break down the stored model's RMSE by movie and user rating counts."""
    data = Dataset(spark, data_dir)
    return evaluation.rmse_by_support(
        data.stored_model(model_dir), data.history, thresholds
    )
