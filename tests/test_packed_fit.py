"""Tests that fitting large tables in packed blocks matches MLlib's model with less shuffling."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelrank.functions.matrices import from_planes, serialize_byte_shuffled
from reelrank.model import AlsParams
from reelrank.operators import packed_fit, training
from reelrank.operators.training import Trainer, train_als
from reelrank.plans import all_jobs
from reelrank.sources.models import load_model
from tests.support import assert_same_rows, vectors

FAST_ALS_PARAMS = AlsParams(rank=3, max_iter=2)


@pytest.fixture
def ratings(spark):
    """Return synthetic ratings with duplicates, a hot movie, rare movies, and ids beyond 32 bits."""
    return spark.range(3000).selectExpr(
        "(id % 211 - 9) * 1000000007 AS user_id",
        "if(id % 3 = 0, 7, xxhash64(id % if(id % 3 = 1, 13, 997))) AS item_id",
        "0.5D + pmod(hash(id), 10) * 0.45D AS rating",
    )


def force_packed_fit(monkeypatch):
    monkeypatch.setattr(training, "_PACKED_RATINGS", 1)
    monkeypatch.setattr(packed_fit, "_STRIP_RATINGS", 200)
    monkeypatch.setattr(packed_fit, "_MANY_RATERS", 4)
    monkeypatch.setattr(Trainer, "_fit_by_mllib", None)


def assert_same_model(actual, expected):
    assert actual.params == expected.params
    for side in ("user_factors", "item_factors"):
        actual_factors, expected_factors = (
            vectors(getattr(model, side)) for model in (actual, expected)
        )
        assert actual_factors.keys() == expected_factors.keys()
        assert (
            max(
                np.abs(actual_factors[key] - expected_factors[key]).max()
                for key in expected_factors
            )
            < 1e-6
        )


def test_byte_shuffle_round_trip_preserves_values_shape_and_dtype():
    arrays = [
        np.int64([-(2**63), 5]),
        np.float32([[0.1, -2], [3, 4e9]]).T,
        np.empty((0, 3)),
    ]
    for actual, expected in zip(
        from_planes(pa.scalar(serialize_byte_shuffled(*arrays))), arrays, strict=True
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize(("n_rows", "max_iter"), [(2, 1), (3000, 6)])
def test_packed_fit_matches_mllib(ratings, monkeypatch, n_rows, max_iter):
    train_args = ratings.limit(n_rows), replace(FAST_ALS_PARAMS, max_iter=max_iter)
    expected = train_als(*train_args)
    force_packed_fit(monkeypatch)
    assert_same_model(train_als(*train_args), expected)


def test_filtered_packed_fit_initializes_from_filtered_users(ratings, monkeypatch):
    predicate = expr("user_id % 3 != 0 AND rating < 4")
    expected = Trainer(ratings).fit(FAST_ALS_PARAMS, predicate)
    force_packed_fit(monkeypatch)
    assert_same_model(Trainer(ratings).fit(FAST_ALS_PARAMS, predicate), expected)


def test_packed_fit_rejects_null_ratings(ratings, monkeypatch):
    force_packed_fit(monkeypatch)
    with pytest.raises(PythonException, match="rating must not be null"):
        train_als(
            ratings.withColumn("rating", expr("nullif(rating, 0.5D)")), FAST_ALS_PARAMS
        )


def test_fits_sharing_cores_use_fewer_blocks(ratings, monkeypatch):
    layouts, original_layout = [], packed_fit._layout
    force_packed_fit(monkeypatch)
    monkeypatch.setattr(
        packed_fit,
        "_layout",
        lambda *args: layouts.append(original_layout(*args)) or layouts[-1],
    )
    assert_same_model(
        Trainer(ratings).fit(FAST_ALS_PARAMS), train_als(ratings, FAST_ALS_PARAMS)
    )
    assert [(layout.user_blocks, layout.movie_blocks) for layout in layouts] == [
        (4, 2),
        (8, 3),
    ]


def assert_packed_fit_matches_mllib(
    job_name, model_subdir, spark, data_dir, output_dir, monkeypatch
):
    def run_job(run_name):
        result_df = all_jobs()[job_name](
            spark, data_dir, f"{output_dir}/{run_name}", params=FAST_ALS_PARAMS
        )
        return result_df.drop("features").toArrow(), load_model(
            spark, f"{output_dir}/{run_name}/{model_subdir}"
        )

    expected_rows, expected_model = run_job("plain")
    force_packed_fit(monkeypatch)
    actual_rows, actual_model = run_job("packed")
    assert actual_rows.num_rows
    assert_same_rows(actual_rows, expected_rows, tolerance=1e-5)
    assert_same_model(actual_model, expected_model)


def test_implicit_packed_fit_matches_mllib(ratings, monkeypatch):
    implicit_ratings = ratings.withColumn("rating", F.round("rating") - 2)
    expected = training.train_implicit_als(
        implicit_ratings, replace(FAST_ALS_PARAMS, alpha=4.0)
    )
    force_packed_fit(monkeypatch)
    assert_same_model(
        training.train_implicit_als(
            implicit_ratings, replace(FAST_ALS_PARAMS, alpha=4.0)
        ),
        expected,
    )


def test_unfiltered_packed_fit_does_not_recompute_user_ids(ratings, monkeypatch):
    force_packed_fit(monkeypatch)
    monkeypatch.setattr(training, "raters", None)
    assert train_als(ratings, FAST_ALS_PARAMS).user_factors.count() == 211


def test_null_ids_do_not_affect_packed_initialization(spark, ratings, monkeypatch):
    ratings = ratings.union(spark.sql("VALUES (5, NULL, 1D), (NULL, 5, 2D)"))
    expected = train_als(ratings, FAST_ALS_PARAMS)
    force_packed_fit(monkeypatch)
    assert_same_model(train_als(ratings, FAST_ALS_PARAMS), expected)


@pytest.mark.parametrize("id_type", ["int", "bigint"])
def test_initial_factors_are_assigned_to_blocks_without_a_join(
    ratings, monkeypatch, id_type
):
    id_exprs = (f"{id_type}({key} % 100003) AS {key}" for key in ("user_id", "item_id"))
    ratings = ratings.selectExpr(*id_exprs, "rating")
    expected = train_als(ratings, FAST_ALS_PARAMS)
    joined_columns = []
    original_join = type(ratings).join

    def join_spy(left, right, *args):
        joined_columns.extend(left.columns + right.columns)
        return original_join(left, right, *args)

    force_packed_fit(monkeypatch)
    monkeypatch.setattr(type(ratings), "join", join_spy)
    assert_same_model(train_als(ratings, FAST_ALS_PARAMS), expected)
    assert joined_columns and "features" not in joined_columns
