SELECT count(*) AS n_total, count(error) AS n_scored, avg(error * error) AS mse, sqrt(mse) AS rmse
FROM (SELECT rating - list_dot_product(user_vector, movie_vector) AS error
      FROM history LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (item_id))
