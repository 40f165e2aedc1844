"""Line-by-line parsing of export files that may contain malformed records.

Each parser takes a batch or streaming DataFrame with a ``line`` column and adds typed columns and
an ``outcome``: ``stored``, ``header``, or the rejection reason. The typed columns are meaningful
only for ``stored`` lines. A CSV reader could misparse an unbalanced quote or consume the next line;
matching whole lines prevents a malformed record from affecting others.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from reelrank.functions.catalog import is_valid_relevance
from reelrank.functions.ratings import is_in_rating_range
from reelrank.functions.times import event_time
from reelrank.sources import csv_files
from reelrank.sources.csv_files import CsvLayout
from reelrank.sources.scratch import new_scratch_path

STORED = "stored"
HEADER = "header"
LINES_SCHEMA = "line STRING"

# IDs fit in 64 bits, timestamps are epoch seconds, and decimals have no sign or exponent.
ID_PATTERN = "[0-9]{1,18}"
OPTIONAL_ID_PATTERN = f"(?:{ID_PATTERN})?"
QUOTABLE_ID_PATTERN = f'(?:{ID_PATTERN}|"{ID_PATTERN}")'
SECONDS_PATTERN = "[0-9]{1,10}"
DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
# A field is either quoted with inner quotes doubled, or has no commas or quotes. The quantifiers
# are possessive so that a very long field cannot overflow the regex engine's stack.
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'
# Match up to the next comma, and the rest of the line, respectively.
PLAIN_FIELD_PATTERN = "[^,]*+"
REMAINDER_PATTERN = "(?s:.*+)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or folder as lines, with a ``line_id`` ordered by file, then position."""
    lines = spark.read.schema(LINES_SCHEMA).text(path)
    line_id = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return lines.select(line_id.alias("line_id"), "line")


def select_file_lines(export_lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Select one file's ``(line_id, line)`` rows from a table containing a whole export."""
    return export_lines.filter(col("file_name") == layout.file_name).select(
        "line_id", "line"
    )


def unpack_file(
    export_lines: DataFrame, layout: CsvLayout, keep_order: bool = False
) -> str:
    """Extract one file of an archived export to a scratch folder as text and return its path."""
    lines = select_file_lines(export_lines, layout)
    folder = new_scratch_path(export_lines.sparkSession, "export")
    (lines.orderBy("line_id") if keep_order else lines).select("line").write.text(
        folder
    )
    return folder


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of the valid lines."""
    return parsed.filter(col("outcome") == STORED).drop("line_id", "line", "outcome")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines as ``(line, reason)``."""
    invalid_df = parsed.filter(~col("outcome").isin(STORED, HEADER))
    return invalid_df.select("line", col("outcome").alias("reason"))


def latest_valid_rows_per_key(parsed: DataFrame, key: str) -> DataFrame:
    """Like ``select_valid_rows``, but deduplicate by ``key``, keeping the last line."""
    value_columns = [name for name in select_valid_rows(parsed).columns if name != key]
    return (
        parsed.filter(col("outcome") == STORED)
        .groupBy(key)
        .agg(max_by(struct(*value_columns), "line_id").alias("last"))
        .select(key, "last.*")
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ratings. Invalid timestamps become null, and extra fields are ignored."""
    user_id, item_id, rating, epoch_seconds = _split_plain_fields(4)
    columns = {
        "user_id": user_id.try_cast("bigint"),
        "item_id": item_id.try_cast("bigint"),
        "rating": rating.try_cast("double"),
        "rated_at": _parse_event_time(epoch_seconds),
    }
    checks = {
        "too_few_fields": _line_matches(
            PLAIN_FIELD_PATTERN, PLAIN_FIELD_PATTERN, REMAINDER_PATTERN
        ),
        "bad_id": _line_matches(ID_PATTERN, ID_PATTERN, REMAINDER_PATTERN),
        "bad_rating": is_in_rating_range(_parse_third_field_as_decimal()),
    }
    return _with_outcome(lines.withColumns(columns), csv_files.RATINGS_CSV, checks)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse the catalog. Text is unquoted and otherwise unchanged; empty text becomes null."""
    item_id, title, genres = _parse_csv_fields(3)
    columns = {"item_id": item_id.try_cast("bigint"), "title": title, "genres": genres}
    checks = {
        "bad_fields": _line_matches(
            CSV_FIELD_PATTERN, CSV_FIELD_PATTERN, CSV_FIELD_PATTERN
        ),
        "bad_id": _line_matches(QUOTABLE_ID_PATTERN, REMAINDER_PATTERN),
    }
    return _with_outcome(lines.withColumns(columns), csv_files.MOVIES_CSV, checks)


def parse_tags(lines: DataFrame) -> DataFrame:
    """Parse free-text tags. Empty tags and invalid timestamps become null."""
    user_id, item_id, tag, epoch_seconds = _parse_csv_fields(4)
    columns = {
        "user_id": user_id.try_cast("bigint"),
        "item_id": item_id.try_cast("bigint"),
        "tag": tag,
        "tagged_at": _parse_event_time(epoch_seconds),
    }
    checks = {
        "bad_fields": _line_matches(
            CSV_FIELD_PATTERN, CSV_FIELD_PATTERN, CSV_FIELD_PATTERN, CSV_FIELD_PATTERN
        ),
        "bad_id": _line_matches(
            QUOTABLE_ID_PATTERN, QUOTABLE_ID_PATTERN, REMAINDER_PATTERN
        ),
    }
    return _with_outcome(lines.withColumns(columns), csv_files.TAGS_CSV, checks)


def parse_links(lines: DataFrame) -> DataFrame:
    """Parse external IDs. Either may be empty; ``imdb_id`` stays a string to keep leading zeros."""
    item_id, imdb_id, tmdb_id = _split_plain_fields(3)
    columns = {
        "item_id": item_id.try_cast("bigint"),
        "imdb_id": nullif(imdb_id, lit("")),
        "tmdb_id": tmdb_id.try_cast("bigint"),
    }
    checks = {
        "bad_fields": _line_matches(
            PLAIN_FIELD_PATTERN, PLAIN_FIELD_PATTERN, PLAIN_FIELD_PATTERN
        ),
        "bad_id": _line_matches(ID_PATTERN, REMAINDER_PATTERN),
        "bad_outside_id": _line_matches(
            ID_PATTERN, OPTIONAL_ID_PATTERN, OPTIONAL_ID_PATTERN
        ),
    }
    return _with_outcome(lines.withColumns(columns), csv_files.LINKS_CSV, checks)


def parse_genome_tags(lines: DataFrame) -> DataFrame:
    """Parse an export's genome tag IDs and names."""
    tag_id, tag_name = _parse_csv_fields(2)
    columns = {"tag_id": tag_id.try_cast("bigint"), "tag": tag_name}
    checks = {
        "bad_fields": _line_matches(CSV_FIELD_PATTERN, CSV_FIELD_PATTERN),
        "bad_id": _line_matches(ID_PATTERN, REMAINDER_PATTERN),
        "no_name": tag_name.isNotNull(),
    }
    return _with_outcome(lines.withColumns(columns), csv_files.GENOME_TAGS_CSV, checks)


def parse_genome_scores(lines: DataFrame, tag_names: DataFrame) -> DataFrame:
    """Parse relevance scores and join them to the same export's ``(tag_id, tag)`` lookup table."""
    item_id, tag_id, relevance = _split_plain_fields(3)
    columns = {
        "item_id": item_id.try_cast("bigint"),
        "tag_id": tag_id.try_cast("bigint"),
        "relevance": relevance.try_cast("double"),
    }
    checks = {
        "bad_fields": _line_matches(
            PLAIN_FIELD_PATTERN, PLAIN_FIELD_PATTERN, PLAIN_FIELD_PATTERN
        ),
        "bad_id": _line_matches(ID_PATTERN, ID_PATTERN, REMAINDER_PATTERN),
        "bad_relevance": is_valid_relevance(_parse_third_field_as_decimal()),
        "unknown_tag": col("tag").isNotNull(),
    }
    joined_df = lines.withColumns(columns).join(tag_names, "tag_id", "left")
    joined_df = joined_df.select("line", "item_id", "tag_id", "tag", "relevance")
    return _with_outcome(joined_df, csv_files.GENOME_SCORES_CSV, checks)


def _with_outcome(
    lines: DataFrame, layout: CsvLayout, checks: Mapping[str, Column]
) -> DataFrame:
    """Add the ``outcome`` column. For an invalid line, it names the first failed check."""
    outcome = when(col("line") == layout.header, HEADER)
    for reason, is_valid in checks.items():
        outcome = outcome.when(~is_valid.eqNullSafe(True), reason)
    return lines.withColumn("outcome", outcome.otherwise(STORED))


def _anchored_pattern(*field_patterns: str) -> str:
    return r"\A" + ",".join(field_patterns) + r"\z"


def _line_matches(*field_patterns: str) -> Column:
    return col("line").rlike(_anchored_pattern(*field_patterns))


def _parse_third_field_as_decimal() -> Column:
    """Return the third field as a double, or null if it is not a plain decimal."""
    return regexp_extract(
        "line",
        _anchored_pattern(
            PLAIN_FIELD_PATTERN,
            PLAIN_FIELD_PATTERN,
            f"({DECIMAL_PATTERN})(?:,{REMAINDER_PATTERN})?",
        ),
        1,
    ).try_cast("double")


def _split_plain_fields(num_fields: int) -> list[Column]:
    """Return the first ``num_fields`` comma-separated fields. Missing fields are null."""
    fields = split("line", ",")
    return [get(fields, index) for index in range(num_fields)]


def _parse_csv_fields(num_fields: int) -> list[Column]:
    """Parse and unquote a line of exactly ``num_fields`` CSV fields. Empty fields become null."""
    pattern = _anchored_pattern(*[CSV_FIELD_PATTERN] * num_fields)
    fields = [
        regexp_extract("line", pattern, group) for group in range(1, num_fields + 1)
    ]
    unquoted = [regexp_replace(field, r'\A"|"\z', "") for field in fields]
    return [nullif(replace(text, lit('""'), lit('"')), lit("")) for text in unquoted]


def _parse_event_time(seconds: Column) -> Column:
    return event_time(
        when(seconds.rlike(_anchored_pattern(SECONDS_PATTERN)), seconds).cast("bigint")
    )
