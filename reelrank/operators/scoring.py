"""Rating predictions for user-movie pairs, as dot products not clipped to the rating scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from reelrank.functions.vectors import dot
from reelrank.model import FactorModel
from reelrank.operators.ratings import rating_pairs
from reelrank.operators.skew import (
    LookupTable,
    fits_broadcast,
    lookup,
    hot_key_condition,
)
from reelrank.schemas import PAIR_COLUMNS
from reelrank.sources.scratch import materialize


def with_predictions(model: FactorModel, rows: DataFrame) -> DataFrame:
    """Add ``cold_user``, ``cold_movie`` and ``prediction``, which is null if either is cold.

    All input rows are kept, and any extra columns in the factor tables are included.
    """
    users, movies = _get_factor_tables(model)
    with_vectors = lookup(rows, (users, "user_id"), (movies, "item_id"), how="left")
    return _score_rows(rows, with_vectors, model.rank)


def with_bulk_predictions(model: FactorModel, rows: DataFrame) -> DataFrame:
    """Variant of ``with_predictions`` for large inputs that are cheap to scan.

    The factor tables must contain only ids and vectors. If neither can be broadcast, a plain join
    would shuffle a vector with every row. Here only rows for infrequent movies do so; vectors for
    hot movies are added last with a broadcast join.
    """
    users, movies = _get_factor_tables(model)
    if fits_broadcast(movies) or fits_broadcast(users):
        return with_predictions(model, rows)
    movies = materialize(
        movies.join(rows.groupBy("item_id").count().hint("merge"), "item_id")
    )
    is_hot = hot_key_condition(movies, "count")
    is_hot = lit(True) if is_hot is None else is_hot
    hot_movies = movies.filter(is_hot).selectExpr(
        "item_id", "movie_vector AS wanted_vector"
    )
    hot_ids = broadcast(hot_movies[["item_id"]])
    rare_movies = movies.filter(~is_hot).drop("count")
    rare_rows = lookup(
        rows.join(hot_ids, "item_id", "left_anti"), (rare_movies, "item_id"), how="left"
    )
    all_rows = rare_rows.unionByName(rows.join(hot_ids, "item_id", "left_semi"), True)
    with_vectors = (
        lookup(all_rows, (users, "user_id"), how="left")
        .join(broadcast(hot_movies), "item_id", "left")
        .withColumn("movie_vector", coalesce("movie_vector", "wanted_vector"))
    )
    return _score_rows(rows, with_vectors.drop("wanted_vector"), model.rank)


class BatchScorer:
    """Scores streaming micro-batches without shuffling a large model for each batch."""

    def __init__(self, model: FactorModel) -> None:
        self._users, self._movies = map(
            LookupTable, _get_factor_tables(model), PAIR_COLUMNS
        )
        self._rank = model.rank

    def with_predictions(self, batch: DataFrame) -> DataFrame:
        """Add ``cold_user``, ``cold_movie`` and ``prediction``."""
        return _score_rows(
            batch, self._movies.join(batch, self._users.join(batch)), self._rank
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return a ``status`` for every request, with a ``prediction`` if it can be scored."""
        scored = self.with_predictions(rating_pairs(requests))
        return scored.select(
            *PAIR_COLUMNS, _request_status().alias("status"), "prediction"
        )


def predict(model: FactorModel, pairs: DataFrame, bulk: bool = False) -> DataFrame:
    """Add ``prediction`` to the rows whose user and movie both have a vector; drop the others.

    Set ``bulk`` if the pairs and model meet the requirements of ``with_bulk_predictions``.
    """
    scored = (with_bulk_predictions if bulk else with_predictions)(model, pairs)
    warm_pairs = scored.filter(~col("cold_user") & ~col("cold_movie"))
    return warm_pairs.drop("cold_user", "cold_movie")


def predict_for_user(model: FactorModel, user_id: int, movies: DataFrame) -> DataFrame:
    """Add one user's ``prediction`` to movies with ``features``; empty if the user is cold."""
    user = model.user_factors.filter(col("user_id") == user_id).first()
    user_vector = lit(user["features"] if user else None).cast("array<double>")
    scored = movies.withColumn(
        "prediction", dot(user_vector, col("features"), model.rank)
    )
    return scored.filter(user_vector.isNotNull())


def predict_one(model: FactorModel, user_id: int, item_id: int) -> DataFrame:
    """Return ``(user_id, item_id, prediction)`` for one pair; empty if either side is cold."""
    movie = model.item_factors.filter(col("item_id") == item_id)
    user_id_col = lit(user_id).cast("bigint").alias("user_id")
    return predict_for_user(model, user_id, movie).select(
        user_id_col, "item_id", "prediction"
    )


def join_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join ratings to precomputed predictions. A pair rated n times produces n rows.

    Predictions are deduplicated by pair first, since duplicate requests produce duplicate rows.
    """
    deduplicated = predictions.groupBy(PAIR_COLUMNS).agg(
        F.max("prediction").alias("prediction")
    )
    return lookup(ratings, (materialize(deduplicated), PAIR_COLUMNS))


def _get_factor_tables(model: FactorModel) -> tuple[DataFrame, DataFrame]:
    return (
        model.user_factors.withColumnRenamed("features", "user_vector"),
        model.item_factors.withColumnRenamed("features", "movie_vector"),
    )


def _score_rows(rows: DataFrame, with_vectors: DataFrame, rank: int) -> DataFrame:
    user_vector = col("user_vector")
    movie_vector = col("movie_vector")
    scored = with_vectors.withColumns(
        {
            "cold_user": user_vector.isNull(),
            "cold_movie": movie_vector.isNull(),
            "prediction": dot(user_vector, movie_vector, rank),
        }
    )
    added_columns = scored.drop(*rows.columns, "user_vector", "movie_vector").columns
    return scored.select(*rows.columns, *added_columns)


def _request_status() -> Column:
    return (
        when(col("user_id").isNull() | col("item_id").isNull(), "invalid")
        .when(col("cold_user"), "cold_user")
        .when(col("cold_movie"), "cold_movie")
        .otherwise("scored")
    )
