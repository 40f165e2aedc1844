"""Normalization of free-text tags and movie titles."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import StringType

_TITLE_YEAR_PATTERN = r"(?s)\A(.*)\(([0-9]{4})\)\z"


@pandas_udf(StringType())
def _to_nfc_lowercase(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC").str.lower()


def normalize_tag(tag: Column) -> Column:
    """Normalize a tag to lowercase Unicode NFC, collapsing and trimming whitespace.

    Spark has no built-in NFC normalization, so a pandas UDF is used, but only for non-ASCII text.
    """
    non_ascii_tag = when(octet_length(tag) > length(tag), tag)
    lowercased = coalesce(_to_nfc_lowercase(non_ascii_tag), lower(tag))
    return trim(regexp_replace(lowercased, r"\s+", " "))


def tag_match_key(tag: Column) -> Column:
    """Return the key for matching relevance tags across exports: the trimmed, lowercased name."""
    return lower(trim(tag))


def parse_name_and_year(normalized_title: Column) -> tuple[Column, Column]:
    """Split a title into name (trailing article moved to the front) and year (empty if missing)."""
    name, year = (
        regexp_extract(normalized_title, _TITLE_YEAR_PATTERN, group) for group in (1, 2)
    )
    return regexp_replace(trim(name), r"(?s)\A(.*), (the|an?)\z", "$2 $1"), year
