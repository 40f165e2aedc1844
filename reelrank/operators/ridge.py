"""Multi-target ridge regression on sparse features, with out-of-fold predictions.

MLlib's regression supports one target, so out-of-sample predictions for every movie would need a
fit per target and fold. Here all fits are solved together by conjugate gradients, with one pass
over the training examples per iteration. No cost is quadratic in the number of features.

Each row has the parallel arrays ``indices`` and ``values``. Training examples also have ``targets``
and a ``fold`` below ``FOLDS``; all other rows have ``fold`` equal to ``FOLDS``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    struct,
    when,
    xxhash64,
)

from reelrank.functions.matrices import (
    flatten,
    matrix_to_lists,
    lists_to_matrix,
    to_numpy,
)
from reelrank.operators.ranking import numbered
from reelrank.operators.skew import lookup
from reelrank.sources.scratch import materialize

RIDGE_PENALTY = 1.0
FOLDS = 10
# A fit has converged once its residual norm falls to this fraction of the initial value.
TOLERANCE = 1e-3

_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class RidgeModel:
    """Weights by feature (intercept last), held-out fold and target, plus example counts per fit."""

    weights: np.ndarray
    n_examples: np.ndarray

    def predict_unseen(self) -> Column:
        """Return out-of-fold predictions per row, or null if that fit had no training examples."""
        weights = self.weights

        @arrow_udf("array<double>")
        def predict_batch(
            indices: pa.Array, values: pa.Array, fold: pa.Array
        ) -> pa.Array:
            batch = pa.record_batch(
                {"indices": indices, "values": values, "fold": fold}
            )
            predictions = [
                np.tensordot(design, weights[feature_ids], 1)[
                    np.arange(len(chunk)), to_numpy(chunk["fold"])
                ]
                for chunk, feature_ids, design in _iter_design_matrices(
                    batch, len(weights) - 1
                )
            ]
            return matrix_to_lists(np.vstack(predictions))

        has_examples = lit((self.n_examples > 0).tolist())[col("fold")]
        return when(has_examples, predict_batch("indices", "values", "fold"))


def to_sparse_rows(entries: DataFrame) -> tuple[DataFrame, int]:
    """Convert ``(item_id, feature, value)`` entries to sparse ``(item_id, indices, values)`` rows.

    Also return the number of features. Null values are treated as 0.
    """
    feature_index = numbered(entries.select("feature").distinct(), "feature")
    nonzero_entry = when(col("value") != 0, struct("number", "value"))
    by_item = lookup(entries, (feature_index, "feature")).groupBy("item_id")
    by_item = by_item.agg(collect_list(nonzero_entry).alias("entries"))
    sparse_rows = by_item.selectExpr(
        "item_id", "entries.number AS indices", "entries.value AS values"
    )
    return materialize(sparse_rows), feature_index.count()


def with_folds(rows: DataFrame, is_example: Column) -> DataFrame:
    """Assign training examples to folds round-robin, so even two examples get different folds."""
    indexed = numbered(materialize(rows), is_example.desc(), xxhash64("item_id"))
    fold = when(is_example, col("number") % FOLDS).otherwise(FOLDS).cast("int")
    return indexed.withColumn("fold", fold).drop("number")


def fit_ridge(
    rows: DataFrame,
    n_features: int,
    n_targets: int = 1,
    penalty: float = RIDGE_PENALTY,
    tolerance: float = TOLERANCE,
) -> RidgeModel:
    """Fit each target once per held-out fold, and once on all training examples."""
    examples = rows.filter(col("fold") < FOLDS).select(
        "indices", "values", "fold", "targets"
    )
    penalties = np.append(np.full(n_features, penalty), 0)[:, None, None]

    def get_targets_with_ones(chunk: pa.RecordBatch, *_: np.ndarray) -> np.ndarray:
        return np.hstack([lists_to_matrix(chunk["targets"]), np.ones((len(chunk), 1))])[
            :, None, :
        ]

    sums = _feature_sums(
        examples, get_targets_with_ones, (n_features + 1, FOLDS + 1, n_targets + 1)
    )
    n_examples = sums[-1, :, -1]
    means = sums[:, :, -1:] / np.maximum(n_examples, 1)[:, None]

    def with_intercept(coefs: np.ndarray) -> np.ndarray:
        """Set the intercept that centres the features, which keeps the system well conditioned."""
        return np.concatenate(
            [coefs[:-1], -(means * coefs)[:-1].sum(axis=0, keepdims=True)]
        )

    def matvec(coefs: np.ndarray) -> np.ndarray:
        full_coefs = with_intercept(coefs)
        products = _feature_sums(
            examples,
            lambda _, feature_ids, design: np.tensordot(
                design, full_coefs[feature_ids], 1
            ),
            full_coefs.shape,
        )
        return products + penalties * coefs

    centred_rhs = sums[:, :, :-1] - means * sums[-1:, :, :-1]
    preconditioner = np.where(penalties > 0, 1 / (np.abs(sums[:, :, -1:]) + penalty), 0)
    weights = with_intercept(
        _conjugate_gradients(matvec, centred_rhs, preconditioner, tolerance)
    )
    weights[-1] += sums[-1, :, :-1] / np.maximum(n_examples, 1)[:, None]
    return RidgeModel(weights, n_examples)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a batch of linear systems along the first axis. Each converges independently."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = preconditioner * rhs
    sq_norm = (residual * direction).sum(axis=0)
    threshold = np.maximum(tolerance**2 * sq_norm, 1e-24)
    while (is_active := sq_norm > threshold).any():
        product = matvec(direction)
        alpha = np.divide(
            sq_norm,
            (direction * product).sum(axis=0),
            np.zeros_like(sq_norm),
            where=is_active,
        )
        solution = solution + alpha * direction
        residual = residual - alpha * product
        sq_norm, prev_sq_norm = (preconditioner * residual**2).sum(axis=0), sq_norm
        beta = np.divide(sq_norm, prev_sq_norm, np.zeros_like(sq_norm), where=is_active)
        direction = preconditioner * residual + beta * direction
    return solution


def _feature_sums(
    examples: DataFrame, value_fn: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """For each feature and fit, sum the feature times ``value_fn`` over the training examples."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for chunk, feature_ids, design in _iter_design_matrices(
                batch, shape[0] - 1
            ):
                train_mask = (
                    to_numpy(chunk["fold"])[:, None, None]
                    != np.arange(FOLDS + 1)[:, None]
                )
                sums[feature_ids] += np.tensordot(
                    design.T, train_mask * value_fn(chunk, feature_ids, design), 1
                )
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "place BIGINT, value DOUBLE"
    )
    totals = partial_sums.groupBy("place").sum("value").toArrow()
    result = np.zeros(shape)
    result.put(*map(to_numpy, totals.columns))
    return result


def _iter_design_matrices(
    batch: pa.RecordBatch, intercept_index: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk of rows, its feature ids, and a dense design matrix over those features."""
    for start in range(0, len(batch), _ROWS_PER_CHUNK):
        chunk = batch.slice(start, _ROWS_PER_CHUNK)
        indices, lengths = flatten(chunk["indices"])
        feature_ids, column_indices = np.unique(indices, return_inverse=True)
        design = np.zeros((len(chunk), len(feature_ids) + 1))
        design[np.arange(len(chunk)).repeat(lengths), column_indices] = flatten(
            chunk["values"]
        )[0]
        design[:, -1] = 1
        yield chunk, np.append(feature_ids, intercept_index), design
