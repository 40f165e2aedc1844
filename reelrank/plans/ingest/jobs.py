"""Jobs that ingest CSV files into typed tables.

The ``ingest_*`` jobs read the files in ``export_dir`` or, if it is not set, the lines archived in
the ``export_lines`` table. Each job overwrites its table and its quarantine together, so reruns are
idempotent, and returns the table read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.catalog import select_movie_titles
from reelrank.operators.genome import remap_tags
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.operators.stats import with_item_stats
from reelrank.operators.tags import side_data_coverage
from reelrank.sources import csv_files, public_release, raw_export
from reelrank.sources.dataset import Dataset
from reelrank.sources.ingested import write_parsed
from reelrank.sources.scratch import (
    materialize,
    new_scratch_path,
    resolve_output_folder,
)
from reelrank.sources.tables import publish_table


def ingest_ratings_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Ingest ratings into a typed table, quarantining invalid lines with a rejection reason."""
    lines = Dataset(spark, data_dir).export_file(csv_files.RATINGS_CSV, export_dir)
    return write_parsed(
        raw_export.parse_ratings(lines),
        f"{resolve_output_folder(spark, out_dir)}/ratings",
    )


def ingest_movies_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Ingest the movie catalog, preserving quoted titles and quarantining invalid lines."""
    lines = Dataset(spark, data_dir).export_file(csv_files.MOVIES_CSV, export_dir)
    return write_parsed(
        raw_export.parse_movies(lines),
        f"{resolve_output_folder(spark, out_dir)}/movies",
    )


def ingest_tags_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Ingest free-text tags verbatim, quarantining invalid lines."""
    lines = Dataset(spark, data_dir).export_file(csv_files.TAGS_CSV, export_dir)
    return write_parsed(
        raw_export.parse_tags(lines), f"{resolve_output_folder(spark, out_dir)}/tags"
    )


def ingest_links_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Ingest external movie IDs, preserving leading zeros and quarantining invalid lines."""
    lines = Dataset(spark, data_dir).export_file(csv_files.LINKS_CSV, export_dir)
    return write_parsed(
        raw_export.parse_links(lines), f"{resolve_output_folder(spark, out_dir)}/links"
    )


def ingest_genome_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Ingest relevance scores with their tag names, quarantining invalid lines and unknown tags."""
    data = Dataset(spark, data_dir)
    tag_lines = data.export_file(csv_files.GENOME_TAGS_CSV, export_dir, keep_order=True)
    tags = raw_export.parse_genome_tags(tag_lines)
    tag_names = materialize(raw_export.latest_valid_rows_per_key(tags, "tag_id"))
    score_lines = data.export_file(csv_files.GENOME_SCORES_CSV, export_dir)
    scores = raw_export.parse_genome_scores(score_lines, tag_names)
    return write_parsed(scores, f"{resolve_output_folder(spark, out_dir)}/genome", tags)


def remap_genome_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap an export's relevance scores to the current tag IDs, as IDs differ between exports."""
    data = Dataset(spark, data_dir)
    export = data.table("export_lines")
    tags = raw_export.parse_genome_tags(
        raw_export.select_file_lines(export, csv_files.GENOME_TAGS_CSV)
    )
    tag_names = materialize(raw_export.latest_valid_rows_per_key(tags, "tag_id"))
    score_lines = raw_export.select_file_lines(export, csv_files.GENOME_SCORES_CSV)
    scores = raw_export.parse_genome_scores(score_lines, tag_names)
    return remap_tags(raw_export.select_valid_rows(scores), data.table("genome_tags"))


def load_complete_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip all ratings and movies through CSV and publish per-movie rating counts and means.

    The reloaded ``ratings`` and ``movies`` are published too. The counts are computed only from
    those copies, so they reveal any data loss in the round trip.
    """
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    ratings_csv = _export_csv(data.table("ratings"), csv_files.RATINGS_CSV)
    movies_csv = _export_csv(data.movies, csv_files.MOVIES_CSV)
    ratings = publish_table(
        csv_files.read_ratings(spark, ratings_csv), f"{out}/ratings"
    )
    movies = publish_table(
        csv_files.read_movies(spark, movies_csv, multiline=True), f"{out}/movies"
    )
    counts = with_item_stats(select_movie_titles(movies), filter_valid_ratings(ratings))
    return publish_table(counts, f"{out}/movie_counts")


def load_side_tables_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip tags, links and genome through CSV, publish them and report per-movie coverage."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    tags_csv = _export_csv(data.table("movie_tags"), csv_files.TAGS_CSV)
    links_csv = _export_csv(data.table("movie_links"), csv_files.LINKS_CSV)
    scores_csv = _export_csv(data.table("genome_scores"), csv_files.GENOME_SCORES_CSV)
    tag_names_csv = _export_csv(data.table("genome_tags"), csv_files.GENOME_TAGS_CSV)
    return side_data_coverage(
        publish_table(csv_files.read_links(spark, links_csv), f"{out}/links"),
        publish_table(
            csv_files.read_tags(spark, tags_csv, multiline=True), f"{out}/tags"
        ),
        publish_table(
            csv_files.read_genome(spark, scores_csv, tag_names_csv), f"{out}/genome"
        ),
    )


def publish_dataset_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    salt: str = "release",
) -> DataFrame:
    """Publish all tables as six sorted CSV files with pseudonymized user IDs and read them back.

    Anyone who knows ``salt`` and the original IDs can reverse the mapping, so use a secret salt.
    """
    tables = public_release.build_release_tables(Dataset(spark, data_dir), salt)
    release_dir = public_release.write_release(
        tables, f"{resolve_output_folder(spark, out_dir)}/dataset"
    )
    return public_release.read_records(spark, release_dir, list(tables))


def _export_csv(df: DataFrame, layout: csv_files.CsvLayout) -> str:
    path = new_scratch_path(df.sparkSession, "export")
    csv_files.write_csv(df, path, layout)
    return path
