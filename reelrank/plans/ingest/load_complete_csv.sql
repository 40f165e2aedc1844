SELECT item_id, nullif(title, '') AS title, coalesce(n_ratings, 0) AS n_ratings, avg_rating
FROM movies LEFT JOIN movie_stats USING (item_id)
