"""Tests that user-item pairs are deduplicated in bounded-size partitions, co-located by user."""

from pyspark.sql.functions import lit, spark_partition_id

from reelrank.operators import training
from tests.support import assert_same_rows, settings


def test_partitions_pairs_by_user_and_splits_skewed_user(spark, monkeypatch):
    user_id_expr = "nullif(if(id % 3 = 0, 0, id % 500), 7) * 10000000000 AS user_id"
    ratings_df = spark.range(12_000).selectExpr(
        user_id_expr, "nullif(id % 9000, 5) AS item_id"
    )
    monkeypatch.setattr(training, "_RATINGS_PER_JOIN", 1000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = (
            training.to_implicit_ratings(ratings_df)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert_same_rows(
        result.drop_columns("task"), ratings_df.distinct().select("*", lit(1.0))
    )
    result_pdf = result.to_pandas()
    assert len(result_pdf[["user_id", "task"]].drop_duplicates()) < 500 + 12
    assert result_pdf.task.value_counts().max() < 1200
