"""Model persistence: Parquet factor tables and JSON parameters, versioned together."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.model import FactorModel
from reelrank.session import map_concurrently
from reelrank.sources.files import exists, read_text, write_text
from reelrank.sources.versions import (
    find_version,
    list_versions,
    new_version,
    version_path,
)


def save_model(
    model: FactorModel,
    path: str,
    mode: str = "error",
    label: str = "",
    stats: DataFrame | None = None,
) -> None:
    """Save a model. Replacing an existing model requires ``mode="overwrite"``.

    The save is atomic: until it completes, ``load_model`` sees the previous model, if any. The
    optional ``stats``, rating counts used to filter recommendations, are saved in the same version.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError(f"mode must be 'error' or 'overwrite', not {mode!r}")
    spark = model.user_factors.sparkSession
    if mode == "error":
        require_no_model(spark, path)
    with new_version(spark, path, label) as folder:
        _write_parts(model, folder)
        if stats is not None:
            stats.write.parquet(f"{folder}/item_stats")


def require_no_model(spark: SparkSession, path: str) -> None:
    """Raise if a model exists at ``path``, so that a job can fail fast before training."""
    if list_versions(spark, path):
        raise FileExistsError(
            f"{path} already holds a model; ask for it to be overwritten"
        )


def load_model(spark: SparkSession, path: str, label: str = "") -> FactorModel:
    """Load the current model at ``path``, or the one saved under ``label``."""
    return _read_parts(spark, version_path(spark, path, label))


def load_with_stats(
    spark: SparkSession, path: str
) -> tuple[FactorModel, DataFrame | None]:
    """Load the current model at ``path`` and the rating counts saved with it, if any."""
    folder = version_path(spark, path)
    stats_path = f"{folder}/item_stats"
    return _read_parts(spark, folder), (
        spark.read.parquet(stats_path) if exists(spark, stats_path) else None
    )


def save_model_once(
    spark: SparkSession, path: str, label: str, fit: Callable[[], FactorModel]
) -> FactorModel:
    """Load the model saved under ``label``, fitting and saving it first if it does not exist."""
    if find_version(spark, path, label) is None:
        save_model(fit(), path, "overwrite", label)
    return load_model(spark, path, label)


def publish_release(
    model: FactorModel,
    recommend: Callable[[FactorModel], DataFrame],
    path: str,
    label: str = "",
) -> DataFrame:
    """Publish a model with the recommendations that ``recommend`` generates from its saved copy.

    Both are committed atomically, so readers never pair recommendations with the wrong model.
    Returns the recommendations. Use ``load_model`` and ``read_release`` to read the release later.
    """
    spark = model.user_factors.sparkSession
    with new_version(spark, path, label) as folder:
        _write_parts(model, folder)
        recommendations = recommend(_read_parts(spark, folder))
        recommendations.write.parquet(f"{folder}/recommendations")
    return spark.read.schema(recommendations.schema).parquet(
        f"{folder}/recommendations"
    )


def read_release(spark: SparkSession, path: str, label: str = "") -> DataFrame:
    """Read the recommendations of the latest release, or of the one published under ``label``."""
    return spark.read.parquet(f"{version_path(spark, path, label)}/recommendations")


def _write_parts(model: FactorModel, folder: str) -> None:
    spark = model.user_factors.sparkSession
    tables = {"user": model.user_factors, "item": model.item_factors}

    def write_factors(entity: str) -> None:
        factors = tables[entity].selectExpr(
            f"CAST({entity}_id AS BIGINT) AS {entity}_id",
            "CAST(features AS ARRAY<FLOAT>) AS features",
        )
        factors.write.parquet(f"{folder}/{entity}_factors")

    map_concurrently(spark, write_factors, tables)
    write_text(
        spark, f"{folder}/params.json", json.dumps({**model.params, "rank": model.rank})
    )


def _read_parts(spark: SparkSession, folder: str) -> FactorModel:
    params = json.loads(read_text(spark, f"{folder}/params.json"))
    return FactorModel(
        spark.read.schema(schemas.USER_FACTORS).parquet(f"{folder}/user_factors"),
        spark.read.schema(schemas.ITEM_FACTORS).parquet(f"{folder}/item_factors"),
        params["rank"],
        params,
    )
