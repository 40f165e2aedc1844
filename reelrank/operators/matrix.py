"""The ratings as a sparse matrix, partitioned once and cached for iterative jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from reelrank.operators.ratings import cached
from reelrank.operators.skew import SLICE_ROWS, HotKeys
from reelrank.schemas import PAIR_COLUMNS
from reelrank.session import MAX_TASKS, partition_count
from reelrank.sources.scratch import materialize

_CELLS_PER_TASK = 4_000_000
# Broadcasting up to 128 MiB of movie values is worthwhile, as it avoids shuffling all the ratings.
_MAX_BROADCAST_VALUES = 2**24


def aggregate_rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per user-movie pair: count ``n``, sum ``total``, sum of ``squares``."""
    rating = col("rating")
    return ratings.groupBy(PAIR_COLUMNS).agg(
        count("*").alias("n"),
        F.sum(rating).alias("total"),
        F.sum(rating * rating).alias("squares"),
    )


@dataclass(frozen=True)
class RatingMatrix:
    """The output of ``aggregate_rating_cells``, partitioned by user, with hot users salted.

    Joins reuse the cells' partitioning, and per-movie sums are partially aggregated within each
    task, so neither a hot user nor a hot movie overloads a task. The cells are reshuffled only if
    the movie values are too large to broadcast. ``movies`` holds the ``item_id`` and the number of
    raters, ``degree``, of every movie.
    """

    cells: DataFrame
    active_users: HotKeys
    movies: DataFrame
    n_movies: int
    n_cells: int

    def by_user(self, movie_values: DataFrame) -> GroupedData:
        """Join the cells with numeric values for a subset of ``movies``, and group by user."""
        if self.n_movies * len(movie_values.columns) <= _MAX_BROADCAST_VALUES:
            return self.cells.join(broadcast(movie_values), "item_id").groupBy(
                "user_id"
            )
        hot_movies = self._popular_movies
        salted_cells = hot_movies.split(self.cells.drop("slice", "n_slices"), "user_id")
        return salted_cells.join(
            hot_movies.replicate(movie_values), hot_movies.join_keys
        ).groupBy("user_id")

    def by_movie(
        self, user_values: DataFrame, extra_rows: DataFrame | None = None
    ) -> GroupedData:
        """Inner-join the cells with per-user values, union any ``extra_rows``, group by movie."""
        # Build the hash table from the user values, which never outnumber a task's cells.
        # Without the hint, Spark may broadcast the cells instead.
        replicated_values = self.active_users.replicate(user_values).hint(
            "shuffle_hash"
        )
        joined = self.cells.join(replicated_values, self.active_users.join_keys)
        return (
            joined if extra_rows is None else joined.unionByName(extra_rows, True)
        ).groupBy("item_id")

    @cached_property
    def _popular_movies(self) -> HotKeys:
        return HotKeys(self.cells, "item_id")


@contextmanager
def rating_matrix(
    ratings: DataFrame, slice_rows: int = SLICE_ROWS
) -> Iterator[RatingMatrix]:
    """Cache the matrix within a ``with`` block. Lost partitions are rebuilt from a scratch table."""
    cells = materialize(aggregate_rating_cells(ratings))
    movies = materialize(cells.groupBy("item_id").agg(count("*").alias("degree")))
    n_movies, n_cells = movies.agg(count("*"), F.sum("degree")).first()
    active_users = HotKeys(cells, "user_id", slice_rows)
    n_partitions = min(
        partition_count(cells.sparkSession, n_cells or 0, _CELLS_PER_TASK), MAX_TASKS
    )
    partitioned_cells = (
        active_users.split(cells, "item_id")
        .repartition(n_partitions, *active_users.join_keys)
        .sortWithinPartitions(active_users.join_keys)
    )
    with cached(partitioned_cells):
        # Populate the cache so that the planner knows its partitioning and adds no shuffle.
        partitioned_cells.count()
        yield RatingMatrix(
            partitioned_cells, active_users, movies, n_movies, n_cells or 0
        )
