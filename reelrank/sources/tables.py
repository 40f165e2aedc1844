"""Versioned tables with atomic overwrites, idempotent appends and reuse of results on restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, to_json, xxhash64

from reelrank.sources.files import exists, read_text, write_text
from reelrank.sources.versions import (
    find_version,
    derive_label,
    list_versions,
    new_version,
    version_path,
)

# Manifest listing the digests of the source files for one version of an append-only table.
_CONTENTS = "_CONTENTS"


def publish_table(
    df: DataFrame, path: str, label: str = "", partition_by: str | None = None
) -> DataFrame:
    """Replace the table with ``df`` and return a DataFrame that reads the written data."""
    with new_version(df.sparkSession, path, label) as folder:
        df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, path: str, label: str = "") -> DataFrame:
    """Read the current version of the table, or the one published under ``label``."""
    return spark.read.parquet(version_path(spark, path, label))


def publish_once(
    spark: SparkSession, path: str, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table published under ``label``, building and publishing it if it is missing."""
    existing = find_version(spark, path, label)
    return (
        spark.read.parquet(existing.path)
        if existing
        else publish_table(build(), path, label)
    )


def append_delivery(df: DataFrame, path: str, delivery_id: str) -> bool:
    """Append ``df`` atomically. Skip it and return False if the delivery was already committed."""
    if find_version(df.sparkSession, path, delivery_id):
        return False
    with new_version(df.sparkSession, path, delivery_id) as folder:
        df.write.parquet(folder)
    return True


def append_new_files(
    source: DataFrame, path: str, transform: Callable[[DataFrame], DataFrame]
) -> bool:
    """Append, as one delivery, the source files whose content has not already been ingested.

    Files are identified by a hash of their rows, regardless of name, modification time or row
    order. Returns False if there are no new files. Concurrent writers are not supported.
    """
    spark = source.sparkSession
    file_path = col("_metadata.file_path")
    row_hash = xxhash64(to_json(struct(*source.columns), {"timeZone": "UTC"}))
    digest_expr = concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(38, 0)")))
    manifests = [
        f"{version.path}/{_CONTENTS}" for version in list_versions(spark, path)
    ]
    seen_digests = {
        digest
        for m in manifests
        if exists(spark, m)
        for digest in read_text(spark, m).split()
    }
    file_digests = source.groupBy(file_path).agg(digest_expr).collect()
    new_files = {
        name: digest for name, digest in file_digests if digest not in seen_digests
    }
    if new_files:
        with new_version(
            spark, path, derive_label(sorted(new_files.values()))
        ) as folder:
            transform(source.filter(file_path.isin(*new_files))).write.parquet(folder)
            write_text(spark, f"{folder}/{_CONTENTS}", "\n".join(new_files.values()))
    return bool(new_files)


def read_deliveries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows appended to the table so far."""
    return spark.read.schema(schema).parquet(
        *[v.path for v in list_versions(spark, path)]
    )
