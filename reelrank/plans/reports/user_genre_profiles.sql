SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(*) / max(n_all) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_all FROM history)
JOIN movie_genres USING (item_id)
GROUP BY user_id, genre
