"""Nearest-neighbour search and clustering on feature vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit

from reelrank.defaults import TOP_N, MODEL_SEED
from reelrank.functions.vectors import distance
from reelrank.operators.search import nearest_by_cosine
from reelrank.operators.search.passes import SearchLimits
from reelrank.sources.scratch import materialize

TASTE_CLUSTERS = 10
# High-dimensional vectors are routed to nearly every cell and replicated once per tile.
# Tiles of 64 MiB per side keep that replication low.
LONG_VECTOR_LIMITS = SearchLimits(tile_values=2**23)


def nearest_neighbours(
    vectors: DataFrame,
    candidates: DataFrame,
    id_column: str,
    neighbour_column: str,
    k: int = TOP_N,
    recall: float = 1.0,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Find each id's top ``k`` candidates by cosine similarity of ``features``, excluding itself.

    Returns ``(<id_column>, position, <neighbour_column>, similarity)``.
    """
    key = col(id_column).cast("bigint")
    vector = col("features").alias("vector")
    hits = nearest_by_cosine(
        vectors.select(key.alias("query_id"), vector),
        candidates.select(key.alias("candidate_id"), vector),
        k,
        recall,
        limits,
    )
    return hits.toDF(id_column, "position", neighbour_column, "similarity")


def cluster_users(
    user_factors: DataFrame,
    rank: int,
    n_clusters: int = TASTE_CLUSTERS,
    seed: int = MODEL_SEED,
) -> DataFrame:
    """Cluster users with k-means and return ``(user_id, cluster_id, distance)``.

    ``cluster_id`` is the smallest user id in the cluster, and ``distance`` is to its centroid.
    """
    points = user_factors.withColumn("point", array_to_vector("features"))
    if points.isEmpty():
        labelled = points.withColumn("prediction", lit(0))
    else:
        labelled = (
            KMeans(featuresCol="point", k=n_clusters, seed=seed)
            .fit(points)
            .transform(points)
        )
    assignments = materialize(
        labelled.select("user_id", "features", col("prediction").alias("label"))
    )
    centroids = assignments.groupBy("label").agg(
        F.min("user_id").alias("cluster_id"),
        array(*[avg(col("features")[i]) for i in range(rank)]).alias("mean"),
    )
    # One row per cluster, so the broadcast is bounded and a huge cluster needs no shuffle.
    return assignments.join(broadcast(centroids), "label").select(
        "user_id",
        "cluster_id",
        distance(col("features"), col("mean"), rank).alias("distance"),
    )
