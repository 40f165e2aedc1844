WITH scored AS (
  SELECT rating, list_dot_product(user_vector, movie_vector) AS prediction,
         count(*) OVER (PARTITION BY item_id) AS n_movie,
         count(*) OVER (PARTITION BY user_id) AS n_user
  FROM history LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (item_id))
SELECT CASE WHEN n_movie >= 100 THEN 100 WHEN n_movie >= 25 THEN 25 ELSE 1 END AS movie_band,
       CASE WHEN n_user >= 100 THEN 100 WHEN n_user >= 25 THEN 25 ELSE 1 END AS user_band,
       count(*) AS n_total, count(prediction) AS n_scored,
       avg(rating) FILTER (prediction IS NOT NULL) AS avg_rating,
       avg(prediction) AS avg_prediction, sqrt(avg(pow(rating - prediction, 2))) AS rmse
FROM scored
GROUP BY ALL
