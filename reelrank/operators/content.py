"""Content-based models for cases that ratings alone cannot cover, such as cold start."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    sequence,
    transform,
    when,
)

from reelrank.defaults import MAX_RATING_VALUE, MIN_RATINGS, MIN_RATING_VALUE
from reelrank.functions.catalog import parse_genres, is_valid_relevance
from reelrank.functions.ratings import clip_to_rating_range
from reelrank.model import AlsParams, FactorModel
from reelrank.operators.ranking import numbered
from reelrank.operators.ridge import fit_ridge, to_sparse_rows, with_folds
from reelrank.operators.scoring import with_predictions
from reelrank.operators.skew import lookup, lookup_by_demand
from reelrank.operators.stats import item_stats, with_item_stats
from reelrank.operators.training import train_als
from reelrank.schemas import PAIR_COLUMNS
from reelrank.sources.scratch import materialize

# Genres are fitted in batches, so that features times genres stays below this limit in each fit.
WEIGHTS_PER_FIT = 2**18
# Pseudo-count for Bayesian averaging: the prior mean has the weight of this many ratings.
PRIOR_RATINGS = 3


def predict_genres(
    movies: DataFrame, scores: DataFrame, weights_per_fit: int = WEIGHTS_PER_FIT
) -> DataFrame:
    """Return ``(item_id, has_genres, predicted_genre)`` for catalog movies with tag relevance.

    Fits a one-vs-rest ridge regression on the relevance scores and picks the highest-scoring genre.
    Predictions are out-of-fold: a movie's own genres are excluded from the model that scores it.
    """
    vectors, n_features = to_sparse_rows(_to_tag_features(scores))
    movie_genres = _explode_genres(movies).join(vectors, "item_id", "left_semi")
    genres = numbered(movie_genres.select("genre").distinct(), "genre")
    labels = lookup(movie_genres, (genres, "genre")).groupBy("item_id")
    labels = labels.agg(collect_list("number").alias("own_genres"))
    examples = vectors.join(movies, "item_id", "left_semi").join(
        labels, "item_id", "left"
    )
    examples = examples.withColumn("has_genres", col("own_genres").isNotNull())
    examples = with_folds(examples, col("has_genres"))

    n_genres = max(1, genres.count())
    batch_size = max(1, weights_per_fit // (n_features + 1))
    candidates = reduce(
        DataFrame.union,
        [
            _predict_top_genre(
                examples, n_features, range(n_genres)[start : start + batch_size]
            )
            for start in range(0, n_genres, batch_size)
        ],
    )
    best = candidates.groupBy("item_id", "has_genres").agg(
        F.max("guess")["number"].alias("number")
    )
    predictions = lookup(best, (genres, "number"), how="left")
    return predictions.select(
        "item_id", "has_genres", col("genre").alias("predicted_genre")
    )


def predict_mean_ratings(
    scores: DataFrame, ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return ``(item_id, n_ratings, avg_rating, predicted_rating)`` for movies with tag relevance.

    Regresses the mean rating on the relevance scores of movies with at least ``min_ratings``.
    Predictions are out-of-fold: a movie's own ratings are excluded from the model that scores it.
    """
    vectors, n_features = to_sparse_rows(_to_tag_features(scores))
    examples = with_folds(
        with_item_stats(vectors, ratings), col("n_ratings") >= min_ratings
    )
    model = fit_ridge(examples.withColumn("targets", array("avg_rating")), n_features)
    estimate = model.predict_unseen()[0]
    return examples.select(
        "item_id",
        "n_ratings",
        "avg_rating",
        clip_to_rating_range(estimate).alias("predicted_rating"),
    )


def predict_with_side_data(
    ratings: DataFrame,
    movies: DataFrame,
    scores: DataFrame,
    pairs: DataFrame,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Return ``(user_id, item_id, is_cold, prediction)`` for each distinct pair.

    Blends the ALS prediction with a baseline, the movie's smoothed mean plus the user's bias. The
    ALS weight grows as both the user and the movie gain ratings. Predictions are clipped to the
    rating range and are never null.
    """
    stats = materialize(item_stats(ratings))
    mean = stats.selectExpr("sum(avg_rating * n_ratings) / sum(n_ratings)").first()[0]
    mean = (MIN_RATING_VALUE + MAX_RATING_VALUE) / 2 if mean is None else mean
    movie_means = materialize(
        _compute_smoothed_movie_means(stats, movies, scores, mean)
    )
    user_bias = F.sum(col("rating") - col("quality")) / (count("*") + PRIOR_RATINGS)
    ratings_with_means = lookup_by_demand(ratings, movie_means, "item_id", "n_ratings")
    user_biases = ratings_with_means.groupBy("user_id").agg(
        count("*").alias("n_given"), user_bias.alias("generosity")
    )
    model = train_als(ratings, params)
    user_factors = materialize(model.user_factors.join(user_biases, "user_id"))
    item_factors = materialize(model.item_factors.join(movie_means, "item_id", "right"))
    scored = with_predictions(
        FactorModel(user_factors, item_factors, model.rank),
        pairs.select(PAIR_COLUMNS).distinct(),
    )
    baseline = coalesce("quality", lit(mean)) + coalesce("generosity", lit(0.0))
    support = least("n_given", "n_ratings")
    correction = support / (support + 1) * (col("prediction") - baseline)
    return scored.select(
        *PAIR_COLUMNS,
        (col("cold_user") | col("cold_movie")).alias("is_cold"),
        clip_to_rating_range(baseline + coalesce(correction, lit(0.0))).alias(
            "prediction"
        ),
    )


def _predict_top_genre(
    examples: DataFrame, n_features: int, genres: range
) -> DataFrame:
    """Return each movie's top genre in a batch as ``guess``, an ``(estimate, number)`` struct."""
    genre_ids = sequence(lit(genres[0]), lit(genres[-1])).cast("array<bigint>")
    labels = transform(
        genre_ids, lambda n: array_contains("own_genres", n).cast("double")
    )
    model = fit_ridge(examples.withColumn("targets", labels), n_features, len(genres))
    scored = examples.withColumns(
        {"estimate": model.predict_unseen(), "number": genre_ids}
    )
    top_genre = array_max(arrays_zip("estimate", "number"))
    return materialize(scored.select("item_id", "has_genres", top_genre.alias("guess")))


def _compute_smoothed_movie_means(
    stats: DataFrame, movies: DataFrame, scores: DataFrame, global_mean: float
) -> DataFrame:
    """Shrink each movie's mean rating towards a prior predicted from genres and tag relevance."""
    flags = _explode_genres(movies).select("item_id", concat(lit("genre "), "genre"))
    flags = flags.union(scores.select("item_id", lit("has relevance")).distinct())
    vectors, n_features = to_sparse_rows(
        _to_tag_features(scores).union(flags.select("*", lit(1.0)))
    )
    examples = with_folds(
        vectors.join(movies.select("item_id"), "item_id", "full")
        .join(stats, "item_id", "full")
        .fillna({"n_ratings": 0, "avg_rating": global_mean})
        .withColumns({name: coalesce(name, array()) for name in ("indices", "values")}),
        col("n_ratings") > PRIOR_RATINGS,
    )
    model = fit_ridge(examples.withColumn("targets", array("avg_rating")), n_features)
    estimate = model.predict_unseen()[0]
    n_ratings = col("n_ratings")
    prior_mean = coalesce(estimate, lit(global_mean))
    total = n_ratings * col("avg_rating") + PRIOR_RATINGS * prior_mean
    smoothed_mean = total / (n_ratings + PRIOR_RATINGS)
    return examples.select("item_id", "n_ratings", smoothed_mean.alias("quality"))


def _explode_genres(movies: DataFrame) -> DataFrame:
    return movies.select("item_id", explode(parse_genres(col("genres"))).alias("genre"))


def _to_tag_features(scores: DataFrame) -> DataFrame:
    relevance = col("relevance")
    feature = concat(lit("tag "), "tag_id").alias("feature")
    value = when(is_valid_relevance(relevance), relevance).alias("value")
    return scores.select("item_id", feature, value)
