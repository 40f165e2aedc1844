"""Tests for duplicate movie detection and for publishing the dataset as CSV files."""

from pathlib import Path

from reelrank import schemas
from reelrank.operators.duplicates import duplicate_movies
from reelrank.plans.ingest.jobs import publish_dataset_release
from reelrank.session import local_table
from reelrank.sources import csv_files
from reelrank.sources.versions import version_path
from tests.support import assert_same_rows, settings

DUPLICATE_TITLE_GROUPS = [
    ["Heat, The (1995)", " the\tHEAT(1995) ", "The Heats (1995)", "The Beats (1995)"],
    ["Café 🙂 (2001)", "CAFE\u0301 x (2001)", "afé 🙂 (2001)"],
    ["(1999)", "x (1999)"],
    [f"{'a' * n} (2020)" for n in range(5, 60)],
]
UNMATCHED_TITLES = [
    None,
    "The Heat",
    "The Heat",
    "The Heat (1996)",
    "The Haet (1995)",
    "The Heat (1995) II",
]


def test_titles_within_edit_distance_one_are_grouped_transitively(spark):
    expected = [
        (100 * group + n, title, 100 * group)
        for group, titles in enumerate(DUPLICATE_TITLE_GROUPS)
        for n, title in enumerate(titles)
    ]
    rows = [(*row[:2], None) for row in [*expected, *enumerate(UNMATCHED_TITLES, 900)]]
    assert_same_rows(
        duplicate_movies(local_table(spark, rows, schemas.MOVIES)), expected
    )


def test_part_files_concatenate_to_header_and_records(spark, datasets, tmp_path):
    # Dummy salt, used only in this test.
    salt = "only-for-this-test"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records_df = publish_dataset_release(
            spark, datasets["odd"], str(tmp_path), salt=salt
        )
    release_dir = Path(version_path(spark, f"{tmp_path}/dataset"))
    for layout in (csv_files.RATINGS_CSV, csv_files.MOVIES_CSV, csv_files.TAGS_CSV):
        part_files = sorted((release_dir / layout.file_name).glob("part-*"))
        lines = [
            row.line
            for row in sorted(records_df.collect())
            if row.file_name == layout.file_name
        ]
        assert len(part_files) > 1
        concatenated = b"".join(map(Path.read_bytes, part_files)).decode()
        assert concatenated == "\n".join([layout.header, *lines, ""])
    output_files = filter(Path.is_file, release_dir.rglob("*"))
    assert not any(salt.encode() in path.read_bytes() for path in output_files)
