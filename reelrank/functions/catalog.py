"""Column expressions for movie titles, genre lists and tag relevance."""

from pyspark.sql import Column
from pyspark.sql.functions import array_except, coalesce, lit, regexp_extract, split

# Placeholder that the catalog uses for movies with no genres.
NO_GENRES = "(no genres listed)"


def parse_genres(genres: Column) -> Column:
    """Parse a pipe-separated list into distinct genres, in order; empty if there are none."""
    genre_names = split(coalesce(genres, lit("")), r"\|")
    return array_except(genre_names, lit(["", NO_GENRES]))


def release_year(title: Column) -> Column:
    """Extract the year from a title ending in ``(YYYY)``, ignoring trailing spaces; else null."""
    return regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def is_valid_relevance(relevance: Column) -> Column:
    """Check that a tag relevance is in [0, 1]. Returns false for NaN and null for null."""
    return relevance.between(0.0, 1.0)
