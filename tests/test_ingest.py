"""Tests that CSV ingestion never drops or duplicates a line and that well-formed files round-trip."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from reelrank.plans.ingest import jobs
from reelrank.sources import csv_files, raw_export
from reelrank.sources.dataset import Dataset
from reelrank.sources.ingested import read_ingested, read_quarantine
from tests.odd_data import CSV_EXPORT
from tests.support import assert_same_rows, settings


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("export")
    for name, lines in CSV_EXPORT.items():
        (csv_dir / name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode("utf-8-sig")
        )
    return str(csv_dir)


@pytest.mark.parametrize(
    ("job", "table", "files"),
    [
        (jobs.ingest_ratings_csv, "ratings", ["ratings.csv"]),
        (jobs.ingest_movies_csv, "movies", ["movies.csv"]),
        (jobs.ingest_tags_csv, "tags", ["tags.csv"]),
        (jobs.ingest_links_csv, "links", ["links.csv"]),
        (jobs.ingest_genome_csv, "genome", ["genome-scores.csv"]),
    ],
)
def test_rerun_from_crlf_bom_files_accounts_for_every_line(
    spark, datasets, export_dir, tmp_path, job, table, files
):
    from_archive_df = job(spark, datasets["odd"], str(tmp_path))
    job(spark, datasets["empty"], str(tmp_path), export_dir=export_dir)

    ingested_df = read_ingested(spark, f"{tmp_path}/{table}")
    quarantine_df = read_quarantine(spark, f"{tmp_path}/{table}")
    lines = [
        line
        for name in files
        for line in CSV_EXPORT[name]
        if line != CSV_EXPORT[name][0]
    ]
    assert_same_rows(ingested_df, from_archive_df)
    assert ingested_df.count() + quarantine_df.filter(
        col("line").isin(lines)
    ).count() == len(lines)


def test_invalid_genome_lines_are_quarantined_with_reason(spark, datasets, tmp_path):
    jobs.ingest_genome_csv(spark, datasets["odd"], str(tmp_path))
    expected = {
        "3,": "no_name",
        '4,""': "no_name",
        '1,"bad': "bad_fields",
        "1,3,0.5": "unknown_tag",
        "1,9,0.5": "unknown_tag",
        "2,1,1.01": "bad_relevance",
        "2,1,0.5,": "bad_fields",
        "2,1": "bad_fields",
    }
    assert_same_rows(
        read_quarantine(spark, f"{tmp_path}/genome"), list(expected.items())
    )


def test_keeps_latest_row_per_key_across_files_and_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text("".join(f"{n % 2},first {n}\n" for n in range(50)))
    (tmp_path / "b.csv").write_text("".join(f"1,second {n}\n" for n in range(100)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        parsed = raw_export.parse_genome_tags(
            raw_export.read_lines(spark, str(tmp_path))
        )
        assert_same_rows(
            raw_export.latest_valid_rows_per_key(parsed, "tag_id"),
            [(0, "first 48"), (1, "second 99")],
        )


@pytest.mark.parametrize(
    ("name", "layout", "reader"),
    [
        ("ratings", csv_files.RATINGS_CSV, csv_files.read_ratings),
        ("movie_tags", csv_files.TAGS_CSV, csv_files.read_tags),
        ("movie_links", csv_files.LINKS_CSV, csv_files.read_links),
    ],
)
def test_csv_round_trip_only_converts_empty_strings_to_null(
    spark, datasets, tmp_path, name, layout, reader
):
    df = Dataset(spark, datasets["odd"]).table(name)
    csv_files.write_csv(df.repartition(3), f"{tmp_path}/files", layout)
    assert_same_rows(reader(spark, f"{tmp_path}/files"), df.replace("", None))


def test_strict_reader_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,four,3\n"
    )
    with pytest.raises(PySparkException, match="four"):
        csv_files.read_ratings(spark, str(tmp_path)).collect()
