"""Storage for ingested raw files: a typed table and its quarantine table, versioned together."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import now, unix_seconds

from reelrank.schemas import TRIPLE_COLUMNS
from reelrank.session import map_concurrently
from reelrank.sources.csv_files import MOVIES_CSV, RATINGS_CSV
from reelrank.sources.dataset import Dataset
from reelrank.sources.raw_export import (
    latest_valid_rows_per_key,
    parse_movies,
    parse_ratings,
    quarantined_lines,
    select_valid_rows,
)
from reelrank.sources.versions import new_version, version_path


def write_parsed(parsed: DataFrame, path: str, *auxiliary_dfs: DataFrame) -> DataFrame:
    """Publish valid rows and quarantined lines as a new version, and return the valid rows.

    Invalid lines in ``auxiliary_dfs``, the files parsed to enrich this one, are also quarantined.
    """
    spark = parsed.sparkSession
    tables = {
        "rows": select_valid_rows(parsed),
        "quarantine": reduce(
            DataFrame.union, map(quarantined_lines, (parsed, *auxiliary_dfs))
        ),
    }
    with new_version(spark, path) as folder:
        map_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
        )
    return spark.read.schema(tables["rows"].schema).parquet(f"{folder}/rows")


def publish_dataset(
    export: Dataset, path: str, new_ratings: DataFrame, label: str = ""
) -> Dataset:
    """Publish an export's ratings and movies as a dataset that any job can read from ``path``.

    ``new_ratings`` is written to the table of the same name, and invalid lines are quarantined.
    """
    spark = export.spark
    ratings = parse_ratings(export.export_file(RATINGS_CSV))
    movies = parse_movies(export.export_file(MOVIES_CSV, keep_order=True))
    rated_sec = unix_seconds("rated_at").alias("rated_sec")
    tables = {
        "ratings.parquet": select_valid_rows(ratings).select(
            *TRIPLE_COLUMNS, rated_sec
        ),
        "movies.parquet": latest_valid_rows_per_key(movies, "item_id"),
        "new_ratings.parquet": new_ratings.select(TRIPLE_COLUMNS).withColumns(
            {"rated_sec": unix_seconds(now()), "arrived_at": now()}
        ),
        "quarantine": quarantined_lines(ratings).union(quarantined_lines(movies)),
    }
    with new_version(spark, path, label) as folder:
        map_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
        )
    return Dataset(spark, folder)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed rows from the latest completed load."""
    return spark.read.parquet(f"{version_path(spark, path)}/rows")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined ``(line, reason)`` rows from the latest completed load."""
    return spark.read.parquet(f"{version_path(spark, path)}/quarantine")
