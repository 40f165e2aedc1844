"""Read and write the six CSV files of a ratings export using Spark's CSV data source.

These readers expect well-formed files and fail on type mismatches. For unvalidated input, use
``reelrank.sources.raw_export``, which quarantines invalid lines instead.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit
from pyspark.sql.types import StringType, StructField, StructType

from reelrank import schemas


class CsvLayout(NamedTuple):
    """The file name, header line and table schema of one CSV file in an export."""

    file_name: str
    header: str
    schema: str


RATINGS_CSV = CsvLayout(
    "ratings.csv", "userId,movieId,rating,timestamp", schemas.RATINGS
)
MOVIES_CSV = CsvLayout("movies.csv", "movieId,title,genres", schemas.MOVIES)
TAGS_CSV = CsvLayout("tags.csv", "userId,movieId,tag,timestamp", schemas.MOVIE_TAGS)
LINKS_CSV = CsvLayout("links.csv", "movieId,imdbId,tmdbId", schemas.MOVIE_LINKS)
GENOME_SCORES_CSV = CsvLayout(
    "genome-scores.csv", "movieId,tagId,relevance", schemas.GENOME_SCORES
)
GENOME_TAGS_CSV = CsvLayout("genome-tags.csv", "tagId,tag", schemas.GENOME_TAGS)

# UTF-8 with a header. Quotes are escaped by doubling; backslashes and whitespace are preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, layout: CsvLayout) -> None:
    """Write a DataFrame to a new directory of CSV files, each with the layout's header."""
    columns = StructType.fromDDL(layout.schema).names
    df.select(columns).toDF(*layout.header.split(",")).write.options(**CSV_OPTIONS).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, layout: CsvLayout, multiline: bool
) -> DataFrame:
    """Read a CSV file or directory into a DataFrame with the layout's schema.

    ``multiline`` allows line breaks in quoted fields, but makes files unsplittable (one task each).
    """
    raw_schema = StructType(
        [StructField(name, StringType()) for name in layout.header.split(",")]
    )
    raw_df = (
        spark.read.schema(raw_schema)
        .options(**CSV_OPTIONS, multiLine=multiline)
        .csv(path)
    )
    return cast_to_layout(drop_header_rows(raw_df), layout)


def drop_header_rows(raw_df: DataFrame) -> DataFrame:
    """Drop repeated header rows, such as those in concatenated files, from all-string input."""
    return raw_df.filter(~array(*raw_df.columns).eqNullSafe(lit(raw_df.columns)))


def cast_to_layout(raw_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Rename and cast string columns to match the layout's schema."""
    columns = zip(
        layout.header.split(","), StructType.fromDDL(layout.schema), strict=True
    )
    return raw_df.select(
        [raw_df[name].cast(field.dataType).alias(field.name) for name, field in columns]
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings as ``(user_id, item_id, rating, rated_sec)``."""
    return read_csv(spark, path, RATINGS_CSV, multiline=False)


def read_movies(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the catalog as ``(item_id, title, genres)``, preserving quoted titles."""
    return read_csv(spark, path, MOVIES_CSV, multiline)


def read_tags(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read free-text tags as ``(user_id, item_id, tag, tagged_sec)``."""
    return read_csv(spark, path, TAGS_CSV, multiline)


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Read external IDs as ``(item_id, imdb_id, tmdb_id)``, preserving leading zeros."""
    return read_csv(spark, path, LINKS_CSV, multiline=False)


def read_genome(spark: SparkSession, scores_path: str, tags_path: str) -> DataFrame:
    """Read one export's relevance matrix as ``(item_id, tag_id, tag, relevance)``."""
    scores = read_csv(spark, scores_path, GENOME_SCORES_CSV, multiline=False)
    tags = read_csv(spark, tags_path, GENOME_TAGS_CSV, multiline=True)
    return scores.join(tags, "tag_id").select("item_id", "tag_id", "tag", "relevance")
