"""Baseline predictor that models a rating as global mean + user bias + movie bias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelrank.defaults import REG_PARAM
from reelrank.operators.matrix import RatingMatrix, rating_matrix
from reelrank.operators.stats import union_user_and_movie_tables
from reelrank.sources.scratch import LoopCheckpoint, materialize

BIAS_TOLERANCE = 1e-7


def fit_rating_biases(
    ratings: DataFrame, reg_param: float = REG_PARAM, tolerance: float = BIAS_TOLERANCE
) -> DataFrame:
    """Fit user and movie biases and return ``(side, id, n_ratings, adjusted_mean)``.

    ``adjusted_mean`` is the global mean plus the id's bias. The biases minimize the sum over all
    rows of the squared error plus ``reg_param`` times the squares of the row's two biases. Every
    bias is within ``tolerance`` of the exact solution.
    """
    if reg_param <= 0:
        raise ValueError("reg_param must be positive, or the biases are not unique")
    damping = 1 + reg_param
    with rating_matrix(ratings) as matrix:
        mean = matrix.cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
        centered_total = col("total") - col("n") * mean
        bias_aggs = _bias_aggregates(centered_total - col("n") * col("bias"), damping)

        initial = matrix.cells.groupBy("user_id").agg(
            *_bias_aggregates(centered_total, damping)
        )
        targets = matrix.by_movie(initial.drop("n_ratings")).agg(*bias_aggs)
        movies = _solve_movie_biases(matrix, targets, damping, tolerance)
        users = matrix.by_user(movies.drop("n_ratings")).agg(*bias_aggs)
        biases = union_user_and_movie_tables(users, movies).withColumn(
            "adjusted_mean", col("bias") + mean
        )
        return materialize(biases.drop("bias"))


def _bias_aggregates(residual: Column, damping: float) -> list[Column]:
    """Build aggregates for a group's rating count and optimal bias, with the other side fixed."""
    return [
        F.sum("n").alias("n_ratings"),
        (F.sum(residual) / F.sum("n") / damping).alias("bias"),
    ]


def _solve_movie_biases(
    matrix: RatingMatrix, targets: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``(I - M) @ bias = target``, the system left after eliminating the user biases.

    ``M`` takes damped averages of movie values per user, then of those per movie. Alternating
    updates would need about a hundred passes over the ratings; conjugate gradient needs 10 to 20.
    This is the Chronopoulos and Gear (1989) variant, which computes all inner products in a single
    reduction per iteration.
    """
    _, damped_mean = _bias_aggregates(col("n") * col("bias"), damping)
    weight = col("n_ratings")
    residual = col("residual")
    matvec = col("image")
    checkpoint = LoopCheckpoint()
    state = targets.withColumnRenamed("bias", "residual")
    zeros = dict.fromkeys(["bias", "heading", "heading_image"], lit(0.0))
    state = checkpoint.replace(state.withColumns(zeros))
    state_aggs = [F.max(name).alias(name) for name in state.columns[1:]]
    alpha, previous_norm = 1.0, None
    while True:
        by_user = matrix.by_user(state.select("item_id", residual.alias("bias"))).agg(
            damped_mean
        )
        # Pass the state columns through the aggregation to avoid a join.
        grouped = matrix.by_movie(by_user.toDF("user_id", "mean"), state.drop("image"))
        averaged = F.sum(col("n") * col("mean")) / F.sum("n") / damping
        state = checkpoint.replace(
            grouped.agg(*state_aggs, (F.max(residual) - averaged).alias("image"))
        )
        norm, curvature, max_residual = state.agg(
            F.sum(weight * residual * residual),
            F.sum(weight * residual * matvec),
            F.max(F.abs(residual)),
        ).first()
        # M is a contraction with factor 1 / damping**2, so the residual bounds the error.
        if not max_residual or max_residual <= tolerance * (1 - damping**-2):
            return state.select("item_id", "n_ratings", "bias")

        beta = norm / previous_norm if previous_norm else 0.0
        alpha = norm / (curvature - beta * norm / alpha)
        previous_norm = norm
        direction = residual + beta * col("heading")
        direction_matvec = matvec + beta * col("heading_image")
        state = state.withColumns(
            {
                "heading": direction,
                "heading_image": direction_matvec,
                "bias": col("bias") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
