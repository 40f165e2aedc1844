"""Top-k recommendations of unrated movies. Filters run before the limit, so lists are not short.

``ratings`` holds what each user has already rated, ``movies`` the catalog to recommend from, and
``stats`` (from ``item_stats``) each movie's popularity. They are separate inputs because the counts
usually come from historical ratings only, while new ratings must be excluded as well.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, explode, lit, when

from reelrank.defaults import TOP_N, MIN_RATINGS, MIN_RATINGS_THRESHOLDS
from reelrank.functions.vectors import dot, is_zero_vector, l2_normalize
from reelrank.model import FactorModel
from reelrank.operators.catalog import (
    attach_item_stats,
    attach_titles,
    filter_min_ratings,
    get_unrated_pairs,
)
from reelrank.operators.ranking import (
    score_desc_order,
    top_k_per_large_group,
    top_k,
    top_k_per_group,
    top_k_per_user,
)
from reelrank.operators.ratings import liked_pairs, raters, rating_pairs
from reelrank.operators.scoring import predict, predict_for_user
from reelrank.operators.search import top_inner_products, top_inner_products_among
from reelrank.operators.skew import (
    HotKeys,
    fits_broadcast,
    lookup,
    spread,
    prefilter_by_keys,
)
from reelrank.schemas import PAIR_COLUMNS
from reelrank.sources.scratch import materialize

LIST_COLUMNS = ["position", "item_id", "title", "prediction", "n_ratings"]

_LIKED_PER_SLICE = 10_000


def eligible_movies(
    model: FactorModel,
    movies: DataFrame,
    stats: DataFrame,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return ``features``, title and stats for catalog movies with a vector and enough ratings."""
    with_stats = attach_item_stats(
        model.item_factors, filter_min_ratings(stats, min_ratings)
    )
    return attach_titles(with_stats, movies)


def select_recommendation_columns(
    ranked: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Project to the recommendation output schema: ``keys`` followed by ``LIST_COLUMNS``."""
    return ranked.select(*keys, *LIST_COLUMNS)


def recommend_for_user(
    model: FactorModel,
    user_id: int,
    ratings: DataFrame,
    movies: DataFrame,
    stats: DataFrame,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return a user's top ``k`` unrated movies, or no rows if the user is not in the model."""
    scored = _score_unrated_movies(model, user_id, ratings, movies, stats, min_ratings)
    return select_recommendation_columns(top_k(scored, k))


def scenarios_for_user(
    model: FactorModel,
    user_id: int,
    ratings: DataFrame,
    movies: DataFrame,
    stats: DataFrame,
    k: int = TOP_N,
    thresholds: Sequence[int] = MIN_RATINGS_THRESHOLDS,
) -> DataFrame:
    """Return a user's top ``k`` for each ``min_ratings`` in ``thresholds``, scoring only once."""
    candidates = (
        _score_unrated_movies(model, user_id, ratings, movies, stats, min(thresholds))
        .withColumn("min_ratings", explode(lit(sorted(set(thresholds)))))
        .filter(col("n_ratings") >= col("min_ratings"))
    )
    ranked = top_k_per_group(
        candidates, ["min_ratings"], score_desc_order("prediction", "item_id"), k
    )
    return select_recommendation_columns(ranked, ["user_id", "min_ratings"])


def recommend_for_users(
    model: FactorModel,
    users: DataFrame | None,
    ratings: DataFrame,
    movies: DataFrame,
    stats: DataFrame,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
    recall: float = 1.0,
) -> DataFrame:
    """Batch version of ``recommend_for_user`` for ``users``, or for all users if it is None.

    A ``recall`` below 1 uses a faster approximate search that targets that share of the true top k.
    """
    eligible = materialize(eligible_movies(model, movies, stats, min_ratings))
    vectors, user_ratings = _select_user_inputs(model, users, ratings)
    recs = _with_movie_details(
        lambda reuse: top_k_unrated(vectors, eligible, user_ratings, k, recall, reuse),
        eligible,
    )
    return select_recommendation_columns(recs)


def recommend_scenarios(
    model: FactorModel,
    users: DataFrame | None,
    ratings: DataFrame,
    movies: DataFrame,
    stats: DataFrame,
    k: int = TOP_N,
    thresholds: Sequence[int] = MIN_RATINGS_THRESHOLDS,
) -> DataFrame:
    """Batch version of ``scenarios_for_user`` for ``users``, or for all users if it is None."""
    eligible = materialize(eligible_movies(model, movies, stats, min(thresholds)))
    vectors, user_ratings = _select_user_inputs(model, users, ratings)
    queries, candidates, excluded = _build_search_inputs(
        vectors, "user_id", eligible, "item_id", user_ratings
    )
    thresholds = sorted(set(thresholds))
    eligible_by_threshold = [
        filter_min_ratings(eligible, threshold) for threshold in thresholds
    ]
    subsets = [
        _to_search_vectors(df, "item_id", "candidate_id")
        for df in eligible_by_threshold
    ]
    results = zip(
        thresholds, top_inner_products_among(queries, candidates, subsets, k, excluded)
    )
    recs = reduce(
        DataFrame.union,
        [hits.select("*", lit(threshold)) for threshold, hits in results],
    )
    recs = recs.toDF("user_id", "position", "item_id", "prediction", "min_ratings")
    enriched = _with_movie_details(
        lambda reuse: materialize(recs) if reuse else recs, eligible
    )
    return select_recommendation_columns(enriched, ["user_id", "min_ratings"])


def recommend_with_fallback(
    model: FactorModel,
    users: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    stats: DataFrame,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Recommend by model prediction, falling back to mean rating for cold-start users.

    A single search handles both cases. Each movie's mean rating is appended to its vector, and each
    query vector weights either the latent factors or that extra dimension.
    """
    users = materialize(raters(users))
    has_factors = col("features").isNotNull()
    model_vector = array_append(col("features").cast("array<double>"), 0.0)
    fallback_vector = lit([0.0] * model.rank + [1.0])
    queries = users.join(model.user_factors, "user_id", "left").select(
        "user_id",
        when(has_factors, model_vector).otherwise(fallback_vector).alias("features"),
        when(has_factors, "model").otherwise("mean_rating").alias("source"),
    )
    features_with_mean = array_append(
        col("features").cast("array<double>"), col("avg_rating")
    )
    eligible = eligible_movies(model, movies, stats, min_ratings)
    eligible = materialize(
        eligible.select("item_id", features_with_mean.alias("features"))
    )
    recs = top_k_unrated(
        queries, eligible, prefilter_by_keys(ratings, users, "user_id"), k
    )
    return recs.join(queries, "user_id").select(
        "user_id", "position", "item_id", col("prediction").alias("score"), "source"
    )


def rank_shortlists(
    model: FactorModel, requests: DataFrame, movies: DataFrame, k: int = TOP_N
) -> DataFrame:
    """Return the top ``k`` of each user's requested catalog movies, including rated ones."""
    catalog_model = replace(
        model, item_factors=materialize(attach_titles(model.item_factors, movies))
    )
    scored = predict(catalog_model, rating_pairs(requests).distinct())
    return top_k_per_user(scored, k).select(
        "user_id", "position", "item_id", "title", "prediction"
    )


def movie_audiences(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    stats: DataFrame,
    k: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """For each eligible movie, return the top ``k`` users by prediction who have not rated it."""
    eligible = materialize(
        eligible_movies(model, movies, stats, min_ratings).select("item_id", "features")
    )
    return _search_top_k_unrated(
        eligible, "item_id", model.user_factors, "user_id", ratings, k
    )


def explain_lists(
    model: FactorModel, recommendations: DataFrame, ratings: DataFrame
) -> DataFrame:
    """For each recommendation, find the user's liked movie with the highest cosine similarity.

    ``because_item_id`` and ``similarity`` are null if the similarity is undefined for every liked
    movie, or the user has none.
    """
    rec_columns = ["user_id", "position", "item_id"]
    recs = materialize(recommendations.select(rec_columns))
    users = recs.filter("position = 1").select("user_id")
    liked = materialize(liked_pairs(prefilter_by_keys(ratings, users, "user_id")))
    nonzero_factors = model.item_factors.filter(~is_zero_vector(col("features")))
    unit_vectors = materialize(
        nonzero_factors.select(
            "item_id", l2_normalize(col("features"), model.rank).alias("direction")
        )
    )

    hot_users = HotKeys(liked, "user_id", _LIKED_PER_SLICE)
    salted_likes = hot_users.split(lookup(liked, (unit_vectors, "item_id")), "item_id")
    salted_likes = salted_likes.withColumnsRenamed(
        {"item_id": "because_item_id", "direction": "liked_direction"}
    )
    similarities = (
        spread(
            hot_users.replicate(lookup(recs, (unit_vectors, "item_id"))),
            hot_users.join_keys,
        )
        .join(spread(salted_likes, hot_users.join_keys), hot_users.join_keys)
        .withColumn(
            "similarity", dot(col("direction"), col("liked_direction"), model.rank)
        )
        .select(*PAIR_COLUMNS, "because_item_id", "similarity")
    )
    most_similar = top_k_per_large_group(
        similarities, PAIR_COLUMNS, col("similarity"), "because_item_id", 1
    )
    explained = recs.join(most_similar.drop("position"), PAIR_COLUMNS, "left")
    return explained.select(*rec_columns, "because_item_id", "similarity")


def top_k_unrated(
    user_vectors: DataFrame,
    candidates: DataFrame,
    ratings: DataFrame,
    k: int,
    recall: float = 1.0,
    reuse: bool = False,
) -> DataFrame:
    """Return each user's top unrated candidates as ``(user_id, position, item_id, prediction)``."""
    return _search_top_k_unrated(
        user_vectors, "user_id", candidates, "item_id", ratings, k, recall, reuse
    )


def _score_unrated_movies(
    model: FactorModel,
    user_id: int,
    ratings: DataFrame,
    movies: DataFrame,
    stats: DataFrame,
    min_ratings: int,
) -> DataFrame:
    """Score a user's eligible unrated movies. Scoring runs first so no join shuffles vectors."""
    scores = predict_for_user(model, user_id, model.item_factors).drop("features")
    eligible = eligible_movies(
        replace(model, item_factors=scores), movies, stats, min_ratings
    )
    return get_unrated_pairs(user_id, eligible, ratings)


def _search_top_k_unrated(
    query_factors: DataFrame,
    query_id_col: str,
    partners: DataFrame,
    partner_id_col: str,
    ratings: DataFrame,
    k: int,
    recall: float = 1.0,
    reuse: bool = False,
) -> DataFrame:
    queries, candidates, excluded = _build_search_inputs(
        query_factors, query_id_col, partners, partner_id_col, ratings
    )
    hits = top_inner_products(queries, candidates, k, excluded, recall, reuse=reuse)
    return hits.toDF(query_id_col, "position", partner_id_col, "prediction")


def _build_search_inputs(
    query_factors: DataFrame,
    query_id_col: str,
    partners: DataFrame,
    partner_id_col: str,
    ratings: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the query vectors, candidate vectors and excluded pairs for a search."""
    return (
        _to_search_vectors(query_factors, query_id_col, "query_id"),
        _to_search_vectors(partners, partner_id_col, "candidate_id"),
        ratings.selectExpr(
            f"bigint({query_id_col}) query_id", f"bigint({partner_id_col}) candidate_id"
        ),
    )


def _to_search_vectors(factors: DataFrame, id_col: str, id_alias: str) -> DataFrame:
    return factors.selectExpr(f"bigint({id_col}) AS {id_alias}", "features AS vector")


def _with_movie_details(
    search: Callable[[bool], DataFrame], candidates: DataFrame
) -> DataFrame:
    """Run ``search`` and join titles and rating counts to its results.

    The join key can be skewed, since one movie may be recommended to every user. ``search``
    receives a flag indicating whether its results will be scanned more than once.
    """
    details = candidates.select("item_id", "title", "n_ratings")
    exceeds_broadcast_limit = not fits_broadcast(details)
    recs = search(exceeds_broadcast_limit)
    if exceeds_broadcast_limit:
        # Few movies in a large catalog are ever recommended, so that subset may fit in a broadcast.
        recommended_ids = recs.select("item_id").distinct()
        details = materialize(details.join(recommended_ids, "item_id", "left_semi"))
    return lookup(recs, (details, "item_id"))


def _select_user_inputs(
    model: FactorModel, users: DataFrame | None, ratings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the selected users' vectors and a superset of their ratings."""
    if users is None:
        return model.user_factors, ratings
    vectors = materialize(
        model.user_factors.join(raters(users), "user_id", "left_semi")
    )
    return vectors, prefilter_by_keys(ratings, vectors, "user_id")
