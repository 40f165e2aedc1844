"""Double-precision vector arithmetic on array columns.

Sums are unrolled over the vector length because Spark interprets higher-order array functions but
generates code for plain arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    lit,
    sqrt,
    zip_with,
)

_MAX_UNROLLED = 64


def dot(left: Column, right: Column, size: int) -> Column:
    """Return the dot product of two vectors of length ``size``, or null if either is null."""
    if size > _MAX_UNROLLED:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return sum((left[i].cast("double") * right[i] for i in range(size)), lit(0.0))


def l2_normalize(vector: Column, size: int) -> Column:
    """Scale a non-zero vector to unit length, so that dot products give cosine similarity."""
    norm = sqrt(dot(vector, vector, size))
    return zip_with(
        vector, array_repeat(norm, size), lambda value, divisor: value / divisor
    )


def distance(left: Column, right: Column, size: int) -> Column:
    """Return the Euclidean distance between two vectors."""
    diffs = [left[i].cast("double") - right[i] for i in range(size)]
    return sqrt(sum((diff * diff for diff in diffs), lit(0.0)))


def is_zero_vector(vector: Column) -> Column:
    """Check whether every element of a vector is zero."""
    return (array_min(vector) == 0) & (array_max(vector) == 0)
