"""Export the tables as a public dataset: six sorted CSV files with anonymized user IDs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sha2,
    spark_partition_id,
    when,
)

from reelrank.functions.ratings import invalid_rating_reason
from reelrank.operators.ranking import numbered, with_positions
from reelrank.operators.skew import lookup
from reelrank.session import map_concurrently
from reelrank.sources import csv_files
from reelrank.sources.csv_files import CsvLayout
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import materialize
from reelrank.sources.versions import new_version

_DECIMALS = {"rating": 1, "relevance": 5}


def build_release_tables(dataset: Dataset, salt: str) -> dict[CsvLayout, DataFrame]:
    """Build one DataFrame per file: valid half-star ratings of catalog movies and related data.

    Users with ratings are renumbered from 1 in salted-hash order. Only non-empty tags from those
    users are kept. Movies, links and genome scores are limited to movies with a rating or a tag.
    """
    catalog_lookup = (dataset.movies.select("item_id"), "item_id")
    ratings = lookup(
        dataset.table("ratings").filter(invalid_rating_reason(col("rating")).isNull()),
        catalog_lookup,
    )
    salted_hash = sha2(concat(lit(f"{salt}:"), "user_id"), 256)
    user_id_mapping = numbered(ratings.select("user_id").distinct(), salted_hash)

    def anonymize_user_ids(df: DataFrame, table_name: str) -> DataFrame:
        df = lookup(df, (user_id_mapping, "user_id")).withColumn(
            "user_id", col("number") + 1
        )
        return materialize(df.select(dataset.table(table_name).columns))

    ratings = anonymize_user_ids(ratings, "ratings")
    tags = anonymize_user_ids(
        lookup(dataset.table("movie_tags").filter("tag != ''"), catalog_lookup),
        "movie_tags",
    )
    referenced_items = (
        materialize(ratings[["item_id"]].union(tags[["item_id"]]).distinct()),
        "item_id",
    )
    return {
        csv_files.RATINGS_CSV: ratings,
        csv_files.TAGS_CSV: tags,
        csv_files.MOVIES_CSV: lookup(dataset.movies, referenced_items),
        csv_files.LINKS_CSV: lookup(dataset.table("movie_links"), referenced_items),
        csv_files.GENOME_SCORES_CSV: lookup(
            dataset.table("genome_scores"), referenced_items
        ),
        csv_files.GENOME_TAGS_CSV: dataset.table("genome_tags"),
    }


def write_release(tables: Mapping[CsvLayout, DataFrame], path: str) -> str:
    """Publish all files atomically and return the version folder.

    Each CSV is a folder of part files. Concatenating them in name order gives the header followed
    by the records, sorted by all columns with nulls last.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_csv(layout: CsvLayout) -> None:
        df = tables[layout]
        line = _format_csv_record([_format_as_text(name) for name in df.columns]).alias(
            "line"
        )
        # Break ties by partition ID so that many identical rows do not skew the sort.
        records = df.select("*", line, spark_partition_id().alias("part"))
        header = spark.range(1).select(lit(layout.header).alias("line"))
        sort_keys = [col("part").isNotNull(), *map(asc_nulls_last, df.columns), "part"]
        lines = records.unionByName(header, allowMissingColumns=True).orderBy(sort_keys)
        lines.select("line").write.text(f"{folder}/{layout.file_name}")

    with new_version(spark, path) as folder:
        map_concurrently(spark, write_csv, tables)
    return folder


def read_records(
    spark: SparkSession, folder: str, layouts: Sequence[CsvLayout]
) -> DataFrame:
    """Read records as ``(file_name, line_no, line)``, numbered from 1. They may be multiline."""

    def read_csv(layout: CsvLayout) -> DataFrame:
        schema = ", ".join(f"{name} STRING" for name in layout.header.split(","))
        options = csv_files.CSV_OPTIONS | {
            "header": False,
            "multiLine": True,
            "lineSep": "\n",
        }
        df = (
            spark.read.schema(schema)
            .options(**options)
            .csv(f"{folder}/{layout.file_name}")
        )
        return df.select(
            lit(layout.file_name).alias("file_name"),
            regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
            .cast("int")
            .alias("part"),
            monotonically_increasing_id().alias("row"),
            _format_csv_record([df[name] for name in df.columns]).alias("line"),
        )

    lines = reduce(DataFrame.union, map(read_csv, layouts))
    lines = with_positions(lines, "file_name", ["part", "row"])
    return lines.filter("position > 1").selectExpr(
        "file_name", "position - 1 AS line_no", "line"
    )


def _format_as_text(name: str) -> Column:
    if name not in _DECIMALS:
        return col(name).cast("string")
    return when(col(name).isNotNull(), format_string(f"%.{_DECIMALS[name]}f", name))


def _format_csv_record(fields: Sequence[Column]) -> Column:
    def escape_field(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return coalesce(when(text.rlike(r'[,"\r\n]'), quoted), text, lit(""))

    return concat_ws(",", *map(escape_field, fields))
