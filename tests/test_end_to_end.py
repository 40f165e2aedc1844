"""Tests for the resumable end-to-end job and the CLI."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelrank import cli
from reelrank.model import AlsParams
from reelrank.operators.training import Trainer
from reelrank.plans import all_jobs, expected_sql
from reelrank.plans.end_to_end import jobs
from reelrank.plans.ingest.jobs import ingest_movies_csv, ingest_ratings_csv
from reelrank.sources.dataset import Dataset, ratings_from_rows
from reelrank.sources.ingested import read_quarantine
from reelrank.sources.models import load_model
from reelrank.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_valid_ratings,
    read,
    run_sql,
    vectors,
    write_dataset,
)

FAST_TRAINING_KWARGS = {"ranks": (2, 3), "params": AlsParams(max_iter=2)}
PROFILE_RATINGS = [(0, 1, 5), (0, 2, 0.5), (0, 500, 4.5)]


@pytest.fixture
def fits(monkeypatch):
    """Record the params of every ``Trainer.fit`` call made during the test."""
    fit_calls, original_fit = [], Trainer.fit
    monkeypatch.setattr(
        Trainer,
        "fit",
        lambda self, params: fit_calls.append(params) or original_fit(self, params),
    )
    return fit_calls


@pytest.fixture
def command(spark, monkeypatch):
    """Return a CLI runner that reuses the test Spark session without changing its config."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_rerun_skips_completed_stages(spark, datasets, tmp_path, monkeypatch, fits):
    def run_job(profile):
        return jobs.recommender_end_to_end(
            spark,
            datasets["odd"],
            str(tmp_path),
            profile=profile,
            **FAST_TRAINING_KWARGS,
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "scenarios_for_user", lambda *_: 1 / 0)
        run_job(PROFILE_RATINGS)
    assert len(fits) == 4

    resumed_df = run_job(PROFILE_RATINGS)
    assert (
        not resumed_df.isEmpty()
        and resumed_df.where("item_id IN (1, 2, 500)").isEmpty()
    )
    assert_same_rows(
        run_job(ratings_from_rows(spark, PROFILE_RATINGS[::-1])), resumed_df
    )
    assert len(fits) == 4

    first_model = load_model(spark, f"{tmp_path}/model")
    run_job(PROFILE_RATINGS[:2])
    assert len(fits) == 5
    assert load_model(spark, f"{tmp_path}/model").params != first_model.params

    run_job(PROFILE_RATINGS)
    assert len(fits) == 5
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "scenarios_for_user", lambda *_: 1 / 0)
        run_job(PROFILE_RATINGS[:1])
    model = load_model(spark, f"{tmp_path}/model")
    assert_same_rows(model.user_factors, first_model.user_factors)
    assert_same_rows(read_table(spark, f"{tmp_path}/recommendations"), resumed_df)

    history = read_valid_ratings(datasets["odd"], "ratings")
    movies = read(datasets["odd"], "movies")
    candidates = brute_force.get_eligible_vectors(
        vectors(model.item_factors), history, movies
    )
    user_vectors = {0: vectors(model.user_factors)[0]}
    rated_pairs = {row[:2] for row in PROFILE_RATINGS}
    assert_same_rows(
        resumed_df.where("min_ratings = 25").select(
            "position", "item_id", "prediction"
        ),
        [
            row[1:]
            for row in brute_force.brute_force_top_k(
                user_vectors, candidates, 15, rated_pairs
            )
        ],
    )


def test_csv_export_produces_tables_model_and_recommendations_for_all_users(
    spark, datasets, tmp_path
):
    data_dir = datasets["sf0.01"]
    output_dir = str(tmp_path)
    jobs.csv_export_to_recommendations(
        spark,
        data_dir,
        output_dir,
        profile=PROFILE_RATINGS,
        params=FAST_TRAINING_KWARGS["params"],
    )
    recommendations_df = jobs.csv_export_to_recommendations(spark, data_dir, output_dir)
    history = run_sql(data_dir, expected_sql(ingest_ratings_csv)).to_pandas()
    movies = run_sql(data_dir, expected_sql(ingest_movies_csv)).to_pandas()
    model = load_model(spark, f"{output_dir}/release")
    user_vectors = vectors(model.user_factors)
    item_vectors = vectors(model.item_factors)
    assert Dataset(spark, f"{output_dir}/tables").history.count() == len(history)
    assert (
        model.params["n_trained"]
        == len(history) + 4
        == recommendations_df.first().n_trained
    )
    assert brute_force.rmse(history, user_vectors, item_vectors) < 0.55
    assert not read_quarantine(spark, f"{output_dir}/tables").isEmpty()
    rated_pairs = brute_force.get_rated_pairs(history) | {
        row[:2] for row in jobs.EXAMPLE_PROFILE
    }
    for threshold in (25, 100):
        candidates = brute_force.get_eligible_vectors(
            item_vectors, history, movies, threshold
        )
        result_df = recommendations_df.where(
            recommendations_df.min_ratings == threshold
        )
        assert_same_rows(
            result_df.select("user_id", "position", "item_id", "prediction"),
            brute_force.brute_force_top_k(user_vectors, candidates, 15, rated_pairs),
        )


def test_reports_all_invalid_inputs_before_training(spark, tmp_path, fits):
    data_dir = write_dataset(tmp_path)
    pq.write_table(
        pa.table({"item_id": ["1"], "title": ["A"]}), f"{data_dir}/movies.parquet"
    )
    with pytest.raises(
        ValueError, match="item_id should be bigint but is string.*genres.*missing"
    ):
        jobs.recommender_end_to_end(spark, data_dir)
    with pytest.raises(ValueError, match="ratings.parquet does not exist"):
        jobs.recommender_end_to_end(spark, f"{data_dir}/elsewhere")
    assert not fits


def test_rejects_profile_with_wrong_user_id(spark, datasets):
    with pytest.raises(ValueError, match="by user 0"):
        jobs.recommender_end_to_end(spark, datasets["odd"], profile=[(5, 1, 4.0)])


def test_narrower_stored_types_are_accepted_and_widened(spark, tmp_path):
    types = [pa.int32(), pa.int32(), pa.float32(), pa.int32(), pa.timestamp("us")]
    names = ["user_id", "item_id", "rating", "rated_sec", "arrived_at"]
    pq.write_table(
        pa.table([pa.array([3], dtype) for dtype in types], names),
        tmp_path / "new_ratings.parquet",
    )
    data = Dataset(spark, str(tmp_path))
    data.check("new_ratings")
    assert_same_rows(data.arrivals, [(3, 3, 3.0, 3, 3)])
