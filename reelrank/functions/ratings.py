"""Column expressions for star ratings and predicted scores."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

from reelrank.defaults import MAX_RATING_VALUE, MIN_RATING_VALUE, RATING_STEP

# Compare scores at twelve decimal places so that ties don't depend on summation order.
SCORE_SCALE = 1e12


def is_in_rating_range(rating: Column) -> Column:
    """Check that a rating is within the rating range. Returns false for NaN and null for null."""
    return rating.between(MIN_RATING_VALUE, MAX_RATING_VALUE)


def clip_to_rating_range(score: Column) -> Column:
    """Clip a score to the rating range, preserving nulls."""
    return (
        when(score < MIN_RATING_VALUE, MIN_RATING_VALUE)
        .when(score > MAX_RATING_VALUE, MAX_RATING_VALUE)
        .otherwise(score)
    )


def invalid_rating_reason(rating: Column) -> Column:
    """Return the reason a rating is invalid, or null if it is one of the ten half-star values."""
    return (
        when(rating.isNull(), "null_rating")
        .when(~is_in_rating_range(rating), "off_scale")
        .when(rating % RATING_STEP != 0, "off_step")
    )


def squared_error(rating: Column, prediction: Column) -> Column:
    """Return the squared difference between a rating and its prediction."""
    error = rating - prediction
    return error * error


def score_sort_key(score: Column) -> Column:
    """Return a sort key that treats scores differing only by floating-point error as equal."""
    return rint(score * SCORE_SCALE)
