"""Tests that encoding ids as 32-bit codes takes one shuffle and movie codes do not affect the model."""

import pytest
from pyspark.sql.functions import array, col, lit

from reelrank.model import AlsParams
from reelrank.operators import skew
from reelrank.operators.training import Trainer, train_als
from tests.support import vectors

FAST_ALS_PARAMS = AlsParams(rank=3, max_iter=2)


@pytest.fixture
def ratings(spark):
    return spark.range(900).selectExpr(
        "id % 50 user_id", "id % 7 item_id", "1D + id % 4 rating"
    )


def test_fit_shuffles_ratings_once_to_encode_ids(spark, ratings, monkeypatch, capsys):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    trainer = Trainer(ratings.mapInArrow(count_rows, ratings.schema), reuse=False)
    rows_before_fit = rows_read.value
    trainer.fit(FAST_ALS_PARAMS)
    assert rows_read.value - rows_before_fit == 900
    trainer.ratings.explain()
    assert "hashpartitioning(item_id" not in capsys.readouterr().out


def test_model_is_invariant_to_movie_id_magnitude(ratings):
    ids = [0, -1, 2**31 - 2, 2**31 - 1, 2**31, 2**63 - 1, -(2**63)]
    remapped_id = array(*[lit(id_).cast("bigint") for id_ in ids])[col("item_id")]
    expected = vectors(train_als(ratings, FAST_ALS_PARAMS).item_factors)
    actual = vectors(
        train_als(
            ratings.withColumn("item_id", remapped_id), FAST_ALS_PARAMS
        ).item_factors
    )
    assert actual.keys() == set(ids)
    assert all(
        actual[id_] == pytest.approx(expected[n], abs=1e-6) for n, id_ in enumerate(ids)
    )
