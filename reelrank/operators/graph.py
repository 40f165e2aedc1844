"""The ratings as a bipartite user-movie graph: its k-core and its connected components."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from reelrank.defaults import MIN_RATINGS, PROFILE_MOVIES
from reelrank.functions.matrices import to_numpy
from reelrank.operators.matrix import rating_matrix
from reelrank.operators.skew import lookup
from reelrank.operators.stats import union_user_and_movie_tables
from reelrank.schemas import PAIR_COLUMNS
from reelrank.sources.scratch import LoopCheckpoint, materialize

# Number of Arrow batches (10,000 edges each by default) that a task processes in memory at once.
BATCHES_PER_CHUNK = 200


def find_k_core(
    ratings: DataFrame, min_raters: int = MIN_RATINGS, min_movies: int = PROFILE_MOVIES
) -> DataFrame:
    """Return ``(side, id, degree)`` for the largest subgraph that meets both minimum degrees.

    Low-degree users and movies are pruned alternately until convergence, with no iteration limit.
    Each iteration rewrites only the list of remaining movies. Once more than half of the cells
    have been pruned, the function recurses on the remaining cells.
    """
    degree = count("*").alias("degree")
    with rating_matrix(ratings) as matrix:
        checkpoint = LoopCheckpoint()
        movie_degrees, prev_n_movies = matrix.movies, None
        while True:
            movies = checkpoint.replace(
                movie_degrees.where(col("degree") >= min_raters)
            )
            users = matrix.by_user(movies.select("item_id")).agg(degree)
            users = users.where(col("degree") >= min_movies)
            n_movies, n_cells = movies.agg(count("*"), F.sum("degree")).first()
            if n_movies in (prev_n_movies, 0):
                return union_user_and_movie_tables(materialize(users), movies)
            if 2 * n_cells < matrix.n_cells:
                cells = matrix.cells.selectExpr(*PAIR_COLUMNS, "total AS rating")
                id_tables = materialize(users.select("user_id")), movies.select(
                    "item_id"
                )
                remaining_cells = materialize(
                    lookup(cells, *zip(id_tables, PAIR_COLUMNS))
                )
                break
            movie_degrees = matrix.by_movie(users.select("user_id")).agg(degree)
            prev_n_movies = n_movies
    return find_k_core(remaining_cells, min_raters, min_movies)


def summarize_rating_components(ratings: DataFrame) -> DataFrame:
    """Return ``(island_id, n_users, n_movies, n_ratings)`` for each connected component.

    ``island_id`` is the component's smallest movie id. Each user is contracted into their movie
    with the smallest id, which leaves a much smaller movie-only graph.
    """
    users = materialize(
        ratings.groupBy("user_id").agg(
            F.min("item_id").alias("node"), count("*").alias("n_ratings")
        )
    )
    edges = lookup(ratings, (users, "user_id")).selectExpr(
        "item_id AS source", "node AS target"
    )
    node_counts = users.groupBy("node").agg(
        count("*").alias("n_users"), F.sum("n_ratings").alias("n_ratings")
    )
    by_component = (
        connected_components(edges)
        .join(node_counts, "node", "left")
        .groupBy("component")
    )
    return by_component.agg(
        F.min("node").alias("island_id"),
        F.sum("n_users").alias("n_users"),
        count("*").alias("n_movies"),
        F.sum("n_ratings").alias("n_ratings"),
    ).drop("component")


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the ``(source, target)`` edges.

    Each iteration finds local components within bounded chunks of edges, contracts every node into
    one of its local roots, and continues on the contracted graph. Roots are chosen by a hash with
    a new salt each time, so even a long path shrinks by a constant factor per iteration, as in
    Boegeholz, Brand and Todor, "In-database Connected Component Analysis" (2020).
    """
    mappings: list[DataFrame] = []
    while True:
        star_edges = materialize(
            _build_local_star_edges(edges, len(mappings), batches_per_chunk)
        )
        if mappings and star_edges.isEmpty():
            break
        mapping = materialize(
            star_edges.groupBy("node").agg(
                min_by("root", "priority").alias("component")
            )
        )
        mappings.append(mapping)
        # The root of a giant component is a hot key, both in this join and in the one below.
        lookups = (mapping.toDF("node", "source"), "node"), (
            mapping.toDF("root", "target"),
            "root",
        )
        edges = (
            lookup(star_edges, *lookups)
            .where("source != target")
            .select("source", "target")
            .distinct()
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup(
            mapping, (components.toDF("component", "later"), "component"), how="left"
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(later, component) component")
        )
    return components


def _build_local_star_edges(
    edges: DataFrame, salt: int, batches_per_chunk: int
) -> DataFrame:
    """Replace each chunk of edges with one edge from each node to its local component's root."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, batches_per_chunk)):
            codes, nodes = pd.factorize(
                np.concatenate([to_numpy(column) for column in chunk.columns])
            )
            priority = hash_array(hash_array(nodes) + np.uint64(salt)).view(np.int64)
            order = np.argsort(priority)
            roots = order[
                least_connected(np.argsort(order)[codes].reshape(2, -1), len(nodes))
            ]
            yield pa.record_batch(
                {
                    "node": nodes[order],
                    "root": nodes[roots],
                    "priority": priority[roots],
                }
            )

    endpoints = edges.select(col("source").cast("bigint"), col("target").cast("bigint"))
    return endpoints.mapInArrow(
        find_local_roots, "node BIGINT, root BIGINT, priority BIGINT"
    )


def least_connected(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, for nodes indexed from 0."""
    parent = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent
