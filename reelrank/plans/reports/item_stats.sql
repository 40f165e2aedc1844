SELECT *, n_ratings >= 25 AS at_least_25, n_ratings >= 100 AS at_least_100 FROM movie_stats
