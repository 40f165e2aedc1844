"""Read and write published recommendations in the format that downstream consumers need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.sources.csv_files import CSV_OPTIONS
from reelrank.sources.files import read_text, write_text
from reelrank.sources.versions import new_version, version_path

FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {**CSV_OPTIONS, "multiLine": True},
}


def write_recommendations(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Atomically replace the recommendations. Readers see the previous version until commit."""
    options = _get_format_options(format)
    with new_version(df.sparkSession, path) as folder:
        df.write.format(format).options(**options).save(folder)
        write_text(df.sparkSession, f"{folder}/_schema.ddl", df.schema.toDDL())


def read_recommendations(
    spark: SparkSession, path: str, format: str = "parquet"
) -> DataFrame:
    """Read the latest published recommendations with the schema they were written with."""
    folder = version_path(spark, path)
    schema = StructType.fromDDL(read_text(spark, f"{folder}/_schema.ddl"))
    return (
        spark.read.format(format)
        .schema(schema)
        .options(**_get_format_options(format))
        .load(folder)
    )


def _get_format_options(format: str) -> dict:
    if format not in FORMAT_OPTIONS:
        raise ValueError(
            f"format must be one of {sorted(FORMAT_OPTIONS)}, not {format!r}"
        )
    return FORMAT_OPTIONS[format]
