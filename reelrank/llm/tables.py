"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from reelrank.operators import ranking
from reelrank.operators.skew import lookup
from reelrank.sources.scratch import materialize

# Parquet options for rows up to megabytes in size: small row groups, with a size check on every row.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

# Applied while materializing a table. Shuffle files are deleted as soon as the table is written,
# and Arrow batches are capped so that long texts use little Python memory and JVM heap.
_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}


def stored(rows: DataFrame, **parquet_options: object) -> DataFrame:
    """Run ``materialize`` with settings that reduce disk and memory usage."""
    with _use_low_resource_conf(rows.sparkSession):
        return materialize(rows, **parquet_options)


def numbered(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Run ``ranking.numbered`` with settings that reduce disk and memory usage."""
    with _use_low_resource_conf(rows.sparkSession):
        return ranking.numbered(rows, *order_by)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def row_key() -> Column:
    """Return a key that distinguishes rows with null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("no_id"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("row_key")


def held_out(n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string is divisible by ``n_folds``; false if null."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False))


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, with all columns, deduplicated by ``row_key``.

    Only dropped or duplicated keys are joined, so no text is shuffled if they can be broadcast.
    """
    key_decisions = decisions.groupBy("row_key").agg(
        expr("bool_or(kept) AS kept"), expr("count(*) n")
    )
    dropped_or_duplicated = stored(key_decisions.filter("NOT kept OR n > 1").drop("n"))
    rows = documents.select(row_key(), struct("*").alias("row"))
    rows = lookup(rows, (dropped_or_duplicated, "row_key"), how="left")
    unique_rows = rows.filter("kept IS NULL").select("row.*")
    if dropped_or_duplicated.filter("kept").isEmpty():
        return unique_rows
    representative = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unique_rows.union(
        rows.filter("kept").groupBy("row_key").agg(representative).select("row.*")
    )


@contextmanager
def _use_low_resource_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_CONF}
    try:
        for key, value in _LOW_RESOURCE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
