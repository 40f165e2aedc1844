"""Jobs that append to, upsert into and split the stored tables.

A table that does not exist yet under ``out_dir`` is first initialized from the input. An
interrupted run leaves the previous version readable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank import defaults, schemas
from reelrank.operators import merges, splits
from reelrank.operators.ratings import latest_ratings
from reelrank.sources import raw_export, tables
from reelrank.sources.csv_files import MOVIES_CSV
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import resolve_output_folder

_BASE_DELIVERY = "base"


def append_new_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Append ``new_ratings`` to the stored training ratings exactly once, without filtering.

    ``delivery`` is the batch ID. If it is omitted, files are identified by content, so a resent
    file is skipped and a new file adds only its own rows. To verify idempotency, the job repeats
    the append as a producer retry would, and fails if the batch is written again.
    """
    data = Dataset(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/training_ratings"
    tables.append_delivery(
        data.table("ratings").withColumn("is_new", lit(False)), path, _BASE_DELIVERY
    )

    def to_target_schema(df: DataFrame) -> DataFrame:
        return df.drop("arrived_at").withColumn("is_new", lit(True))

    def try_append() -> bool:
        if delivery:
            return tables.append_delivery(
                to_target_schema(data.table("new_ratings")), path, delivery
            )
        return tables.append_new_files(
            data.table("new_ratings"), path, to_target_schema
        )

    if try_append() and try_append():
        raise RuntimeError(f"{path} did not list the delivery after storing it")
    return tables.read_deliveries(spark, path, f"{schemas.RATINGS}, is_new BOOLEAN")


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert ``new_ratings`` into the table holding the latest rating per user and movie."""
    data = Dataset(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/current_ratings"
    tables.publish_once(
        spark, path, _BASE_DELIVERY, lambda: latest_ratings(data.history)
    )
    return tables.publish_table(
        merges.upsert_ratings(tables.read_table(spark, path), data.arrivals), path
    )


def merge_catalog_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert an export's movies into the catalog: insert new movies, update titles and genres."""
    data = Dataset(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir)}/catalog"
    tables.publish_once(spark, path, _BASE_DELIVERY, lambda: data.movies)
    lines = raw_export.select_file_lines(data.table("export_lines"), MOVIES_CSV)
    updates = raw_export.latest_valid_rows_per_key(
        raw_export.parse_movies(lines), "item_id"
    )
    return tables.publish_table(
        merges.upsert_movies(tables.read_table(spark, path), updates), path
    )


def split_train_validation_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weights: Sequence[int] = defaults.TUNING_WEIGHTS,
    seed: int = defaults.SPLIT_SEED,
) -> DataFrame:
    """Write a train/validation/test split of all ratings that is reproducible across engines."""
    return _write_split(spark, data_dir, out_dir, splits.THREE_SETS, weights, seed)


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weights: Sequence[int] = defaults.HOLDOUT_WEIGHTS,
    seed: int = defaults.SPLIT_SEED,
) -> DataFrame:
    """Write the train/test split of all ratings used for the final evaluation."""
    return _write_split(spark, data_dir, out_dir, splits.TWO_SETS, weights, seed)


def sample_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = defaults.SAMPLE_FRACTION,
    seed: int = defaults.SAMPLE_SEED,
) -> DataFrame:
    """Return a deterministic sample of the ratings to reduce training cost."""
    return splits.sample_ratings(
        Dataset(spark, data_dir).table("ratings"), fraction, seed
    )


def _write_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    split_names: Sequence[str],
    weights: Sequence[int],
    seed: int,
) -> DataFrame:
    """Write all splits in one pass, partitioned by ``split_name`` so each can be read alone."""
    ratings = Dataset(spark, data_dir).table("ratings")
    ratings_with_split = ratings.withColumn(
        "split_name", splits.split_name(split_names, weights, seed)
    )
    return tables.publish_table(
        ratings_with_split,
        f"{resolve_output_folder(spark, out_dir)}/splits",
        partition_by="split_name",
    )
