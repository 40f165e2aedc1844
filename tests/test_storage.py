"""Tests that writes are atomic and idempotent."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from reelrank import schemas
from reelrank.model import FactorModel
from reelrank.plans.audits.jobs import audit_ratings
from reelrank.plans.upkeep import jobs as upkeep
from reelrank.sources import tables
from reelrank.sources.dataset import Dataset
from reelrank.sources.files import exists
from reelrank.sources.models import (
    load_model,
    publish_release,
    read_release,
    save_model,
)
from reelrank.sources.recommendations import read_recommendations, write_recommendations
from reelrank.sources.scratch import (
    LoopCheckpoint,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from reelrank.sources.versions import new_version, version_path
from tests.support import assert_same_rows, write_table


def inject_write_failure(df):
    """Return a DataFrame with the same schema that raises an error when written."""
    return df.filter(raise_error("stopped").isNull())


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/a table"


@pytest.fixture
def model(spark, datasets):
    return Dataset(spark, datasets["odd"]).stored_model()


def test_publish_table_overwrites_atomically(spark, path):
    tables.publish_table(spark.range(5), path)
    tables.publish_table(spark.range(2), path)
    with pytest.raises(PySparkException):
        tables.publish_table(inject_write_failure(spark.range(9)), path)
    assert_same_rows(tables.read_table(spark, path), [(0,), (1,)])


def test_batch_append_is_idempotent_with_special_characters_in_name(spark, path):
    with pytest.raises(PySparkException):
        tables.append_delivery(
            inject_write_failure(spark.range(2)), path, "2025/01.a: 100%"
        )
    assert tables.read_deliveries(spark, path, "id BIGINT").isEmpty()
    assert tables.append_delivery(spark.range(2), path, "2025/01.a: 100%")
    assert not tables.append_delivery(spark.range(2), path, "2025/01.a: 100%")
    assert tables.append_delivery(spark.range(1), path, "2025/01.b")
    assert_same_rows(
        tables.read_deliveries(spark, path, "id BIGINT"), [(0,), (0,), (1,)]
    )


def test_concurrent_writers_commit_a_batch_once(spark, path):
    with new_version(spark, path, "same") as first_path, new_version(
        spark, path, "same"
    ) as second_path:
        spark.range(1).write.parquet(first_path)
        spark.range(1).write.parquet(second_path)
    assert tables.read_deliveries(spark, path, "id BIGINT").count() == 1


def test_partially_written_model_cannot_be_loaded(spark, model, path):
    with pytest.raises(PySparkException):
        save_model(
            FactorModel(
                model.user_factors, inject_write_failure(model.item_factors), 8
            ),
            path,
        )
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    save_model(model, path)
    with pytest.raises(FileExistsError):
        save_model(model, path)
    assert_same_rows(load_model(spark, path).user_factors, model.user_factors)


def test_failed_release_keeps_previous_model_and_recommendations(spark, model, path):
    publish_release(model, lambda _: spark.range(1), path)
    smaller_model = FactorModel(model.user_factors.limit(1), model.item_factors, 8)
    with pytest.raises(PySparkException):
        publish_release(
            smaller_model, lambda _: inject_write_failure(spark.range(2)), path
        )
    assert_same_rows(read_release(spark, path), [(0,)])
    assert_same_rows(load_model(spark, path).user_factors, model.user_factors)


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_recommendations_round_trip_in_every_format(spark, path, format):
    rows = [(2**40, 1, ' "Two",\nlines\\ ', 0.1 + 0.2), (1, 2, None, -1.0)]
    recommendations = spark.createDataFrame(
        rows, "user_id BIGINT, position INT, title STRING, prediction DOUBLE"
    )
    write_recommendations(recommendations, path, format)
    assert_same_rows(read_recommendations(spark, path, format), rows, tolerance=0)


@pytest.mark.parametrize(
    "job", [upkeep.upsert_latest_ratings, upkeep.merge_catalog_export]
)
def test_upsert_is_idempotent(spark, datasets, path, job):
    first_run, second_run = (job(spark, datasets["odd"], path) for _ in range(2))
    assert_same_rows(second_run, first_run.withColumn("outcome", lit("unchanged")))


def test_append_is_idempotent(spark, datasets, path):
    assert_same_rows(
        *(upkeep.append_new_ratings(spark, datasets["odd"], path) for _ in range(2))
    )


def test_file_is_appended_once_regardless_of_name_or_modification_time(spark, tmp_path):
    write_table(
        tmp_path / "ratings.parquet",
        schemas.RATINGS,
        [(1, n, 3.0, 0) for n in range(3)],
    )
    (feed_dir := tmp_path / "new_ratings.parquet").mkdir()

    def ingest_file(filename, rows):
        write_table(feed_dir / filename, schemas.NEW_RATINGS, rows)
        return upkeep.append_new_ratings(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).count()

    rows = [(2, 1, 4.0, None, 5), (2, 1, 4.0, None, 5)]
    assert ingest_file("a.parquet", rows) == 5
    assert ingest_file("a.parquet", rows) == ingest_file("a copy.parquet", rows) == 5
    assert ingest_file("b 100%.parquet", rows[:1]) == 6


def test_split_partition_can_be_read_independently(spark, datasets, path):
    splits_df = upkeep.split_train_validation_test(spark, datasets["odd"], path)
    validation_df = spark.read.parquet(
        f"{version_path(spark, f'{path}/splits')}/split_name=validation"
    )
    assert_same_rows(
        validation_df, splits_df.filter("split_name = 'validation'").drop("split_name")
    )


def test_audit_counts_match_stored_invalid_rows(spark, datasets, path):
    reasons = ["null_rating", "off_scale", "off_step"]
    report = audit_ratings(spark, datasets["odd"], path).collect()
    stored_counts = (
        tables.read_table(spark, f"{path}/offending_ratings")
        .groupBy("source", "reason")
        .count()
    )
    assert_same_rows(
        stored_counts,
        [
            (r.source, reason, r[f"n_{reason}"])
            for r in report
            for reason in reasons
            if r[f"n_{reason}"]
        ],
    )


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    outer_file = materialize(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        checkpoint = LoopCheckpoint()
        old_file, new_file = (
            checkpoint.replace(spark.range(1)).inputFiles()[0] for _ in range(2)
        )
        assert get_scratch_root(spark).removeprefix("file:") in new_file
        assert exists(spark, new_file) and not exists(spark, old_file)
    assert exists(spark, outer_file) and not exists(spark, new_file)
