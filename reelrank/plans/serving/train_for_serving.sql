SELECT item_id, n_ratings, avg_rating FROM movie_stats
