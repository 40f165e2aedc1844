"""Least squares for one side of the model while the other side is held fixed.

MLlib supports neither warm starts nor folding in users, so both are implemented here. Each id's
normal equations are sums over its ratings, which Spark partially aggregates before the shuffle;
only the final small linear systems are solved in numpy. Regularization scales with the id's row
count, as in Zhou et al., "Large-scale Parallel Collaborative Filtering for the Netflix Prize"
(2008).

A warm start runs the same steps in ``user_blocks``, which shuffles sums only for popular movies.
"""

from collections.abc import Iterator
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, expr, lit

from reelrank.defaults import MAX_ITER, REG_PARAM, RMSE_TOLERANCE
from reelrank.functions.hashing import hash_fraction
from reelrank.functions.matrices import matrix_to_lists, lists_to_matrix, to_numpy
from reelrank.model import AlsParams, FactorModel
from reelrank.operators.matrix import (
    RatingMatrix,
    aggregate_rating_cells,
    rating_matrix,
)
from reelrank.operators.skew import lookup
from reelrank.operators.user_blocks import user_blocks
from reelrank.sources.scratch import LoopCheckpoint, materialize


class RefreshResult(NamedTuple):
    """A refreshed model, and its training error after each iteration."""

    model: FactorModel
    errors: list[float]


def fold_in_users(
    model: FactorModel, ratings: DataFrame, reg_param: float = REG_PARAM
) -> DataFrame:
    """Fit ``(user_id, features)`` for the users in ``ratings`` against the model's movie factors.

    Ratings of cold-start movies are ignored, and users with no other ratings are omitted.
    """
    movie_factors = _expand_vector_columns(model.item_factors, model.rank, "item_id")
    grouped_cells = lookup(
        aggregate_rating_cells(ratings), (movie_factors, "item_id")
    ).groupBy("user_id")
    return _solve_factors(
        grouped_cells, AlsParams(model.rank, reg_param=reg_param)
    ).select("user_id", "features")


def warm_start(
    ratings: DataFrame,
    item_factors: DataFrame,
    rank: int,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    tolerance: float = RMSE_TOLERANCE,
) -> RefreshResult:
    """Run ALS starting from the given movie factors, initializing missing ones to zero.

    Stops early after the first iteration that reduces the error by less than ``tolerance``.
    """
    params = AlsParams(rank, max_iter, reg_param)
    errors: list[float] = []
    # The final user factors depend on the second-to-last movie factors, so keep two checkpoints.
    checkpoints = LoopCheckpoint(), LoopCheckpoint()
    with user_blocks(ratings, params) as blocks:
        movie_factors = None
        for checkpoint in islice(cycle(checkpoints), max_iter):
            fixed_factors = (
                blocks.next_copies(movie_factors)
                if errors
                else blocks.first_copies(item_factors)
            )
            movie_factors = checkpoint.replace(blocks.solve_movies(fixed_factors))
            error = blocks.training_error(movie_factors)
            if error is None:
                break
            errors.append(error)
            if len(errors) > 1 and errors[-2] - error < tolerance:
                break
        user_factors = materialize(blocks.solve_users(fixed_factors))
    settings = {"reg_param": reg_param, "warm_start": True, "iterations": len(errors)}
    return RefreshResult(
        FactorModel(
            user_factors, movie_factors.select("item_id", "features"), rank, settings
        ),
        errors,
    )


def fit_with_aggregates(
    ratings: DataFrame, params: AlsParams
) -> tuple[DataFrame, DataFrame]:
    """Fit user and movie factors from a random start; no task ever holds all ratings of an id."""
    random_values = [
        hash_fraction(lit(params.seed), lit(i), "item_id") for i in range(params.rank)
    ]
    with rating_matrix(ratings) as matrix:
        initial_factors = matrix.movies.withColumn("features", array(*random_values))
        return next(
            islice(
                _iterate_als(matrix, initial_factors, params), params.max_iter - 1, None
            )
        )


def _iterate_als(
    matrix: RatingMatrix, movie_factors: DataFrame, params: AlsParams
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Solve for users and then movies indefinitely, yielding both factors after each iteration."""
    user_checkpoint = LoopCheckpoint()
    movie_checkpoint = LoopCheckpoint()
    while True:
        grouped_cells = matrix.by_user(
            _expand_vector_columns(movie_factors, params.rank, "item_id")
        )
        user_factors = _solve_factors(
            grouped_cells, params, _implicit_gram_matrix(movie_factors, params)
        )
        user_factors = user_checkpoint.replace(
            user_factors.select("user_id", "features")
        )
        grouped_cells = matrix.by_movie(
            _expand_vector_columns(user_factors, params.rank, "user_id")
        )
        movie_factors = movie_checkpoint.replace(
            _solve_factors(
                grouped_cells, params, _implicit_gram_matrix(user_factors, params)
            )
        )
        yield user_factors, movie_factors


def _solve_factors(
    grouped_cells: GroupedData,
    params: AlsParams,
    implicit_gram: np.ndarray | float = 0.0,
) -> DataFrame:
    """Solve for each group's ``features``, given cells joined with the fixed side's factors.

    With implicit feedback a row has weight ``1 + alpha * rating`` and target 1. ``implicit_gram``
    supplies the baseline weight of 1 that every pair has, observed or not.
    """
    rank, reg_param = params.rank, params.reg_param
    confidence = f"{params.alpha}D * total"
    weight, target = (
        (confidence, f"n + {confidence}") if params.implicit else ("n", "total")
    )

    @arrow_udf("array<double>")
    def solve_normal_equations(
        products: pa.Array, moments: pa.Array, n: pa.Array
    ) -> pa.Array:
        systems = np.empty((len(n), rank, rank))
        rows, cols = np.triu_indices(rank)
        systems[:, rows, cols] = systems[:, cols, rows] = (
            lists_to_matrix(products) + implicit_gram
        )
        systems += reg_param * to_numpy(n)[:, None, None] * np.eye(rank)
        return matrix_to_lists(
            np.linalg.solve(systems, lists_to_matrix(moments)[:, :, None])[:, :, 0]
        )

    sums = grouped_cells.agg(
        _gram_matrix_sums(weight, rank).alias("products"),
        _sum_array([f"({target}) * x{i}" for i in range(rank)]).alias("moments"),
        F.sum("n").alias("n"),
    )
    return sums.withColumn(
        "features", solve_normal_equations("products", "moments", "n")
    ).drop("products")


def _expand_vector_columns(vectors: DataFrame, rank: int, *keys: str) -> DataFrame:
    """Expand vectors into columns ``x0``, ``x1``, ..., so the many sums generate less code."""
    return vectors.selectExpr(
        *keys, *[f"double(features[{i}]) AS x{i}" for i in range(rank)]
    )


def _gram_matrix_sums(weight: str, rank: int) -> Column:
    """Aggregate the upper triangle of the weighted Gram matrix (the sum of outer products)."""
    entries = zip(*np.triu_indices(rank))
    return _sum_array([f"{weight} * x{i} * x{j}" for i, j in entries])


def _sum_array(terms: list[str]) -> Column:
    return expr("array(" + ", ".join(f"sum({term})" for term in terms) + ")")


def _implicit_gram_matrix(vectors: DataFrame, params: AlsParams) -> np.ndarray | float:
    """Return the upper triangle of the Gram matrix, or 0 for explicit feedback.

    This is the all-pairs term of an implicit-feedback system (Hu, Koren and Volinsky, 2008).
    """
    if not params.implicit:
        return 0.0
    return np.array(
        _expand_vector_columns(vectors, params.rank)
        .agg(_gram_matrix_sums("1", params.rank))
        .first()[0]
    )
