"""Brute-force reference implementations of the operators."""

import hashlib

import numpy as np


def brute_force_top_k(queries, candidates, k, excluded=frozenset(), cosine=False):
    """Score all pairs of two vector dicts; return top-k ``(query, position, candidate, score)``."""
    if cosine:
        queries, candidates = (
            {key: v / np.linalg.norm(v) for key, v in vectors.items() if v.any()}
            for vectors in (queries, candidates)
        )
        excluded = {(key, key) for key in queries}
    if not candidates:
        return []
    ids = np.array(list(candidates))
    matrix = np.array(list(candidates.values()))
    rows = []
    for query, vector in queries.items():
        scores, top_k = (matrix * vector).sum(axis=1), []
        for index in np.lexsort((ids, -scores.round(12))):
            if (query, ids[index]) not in excluded:
                top_k.append(
                    (int(query), len(top_k) + 1, int(ids[index]), float(scores[index]))
                )
            if len(top_k) == k:
                break
        rows += top_k
    return rows


def get_eligible_vectors(movie_vectors, history, movies, min_ratings=25):
    """Return the vectors of catalog movies with at least ``min_ratings`` ratings."""
    counts = history.item_id.value_counts()
    catalog = set(movies.item_id)
    return {
        m: v
        for m, v in movie_vectors.items()
        if m in catalog and counts.get(m, 0) >= min_ratings
    }


def get_rated_pairs(ratings):
    """Return the set of rated ``(user_id, item_id)`` pairs."""
    return set(zip(ratings.user_id, ratings.item_id))


def solve_least_squares(ratings, key, other_key, other_vectors, rank, reg_param=0.1):
    """Solve regularized least squares per ``key``, treating missing ``other_vectors`` as zero."""
    factors = {}
    for key_value, rows in ratings.groupby(key):
        design = np.array(
            [other_vectors.get(other, np.zeros(rank)) for other in rows[other_key]]
        )
        normal_matrix = design.T @ design + reg_param * len(rows) * np.eye(rank)
        factors[key_value] = np.linalg.solve(
            normal_matrix, design.T @ rows.rating.to_numpy()
        )
    return factors


def rmse(ratings, user_vectors, movie_vectors):
    """Return the RMSE of the predicted ratings. Every user and movie must have a vector."""
    predicted = [
        user_vectors[user] @ movie_vectors[movie]
        for user, movie in zip(ratings.user_id, ratings.item_id)
    ]
    return root_mean_square(ratings.rating - predicted)


def root_mean_square(errors):
    """Return the root mean square of ``errors``."""
    return float(np.sqrt(np.mean(np.square(errors))))


def buckets(ratings):
    """Return each row's hash bucket for the train/test split."""
    keys = (
        f"0:{user}:{movie}".encode()
        for user, movie in zip(ratings.user_id, ratings.item_id)
    )
    return np.array([int(hashlib.md5(key).hexdigest()[:8], 16) % 10 for key in keys])


def compute_holdout_stats(train, test):
    """Return the train, test and scored row counts, and the training mean's RMSE on scored rows."""
    scored = test[test.user_id.isin(train.user_id) & test.item_id.isin(train.item_id)]
    return (
        len(train),
        len(test),
        len(scored),
        root_mean_square(scored.rating - train.rating.mean()),
    )
