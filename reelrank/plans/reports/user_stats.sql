SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_movies,
       avg(rating) AS avg_rating, stddev_pop(rating) AS stddev_rating,
       min(rated_sec) AS first_sec, max(rated_sec) AS last_sec
FROM history
GROUP BY user_id
