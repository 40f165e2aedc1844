SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, count(*) AS n_total,
       count(*) - count(user_vector) AS n_cold_user, count(*) - count(movie_vector) AS n_cold_movie,
       count(list_dot_product(user_vector, movie_vector)) AS n_scored,
       sqrt(avg(pow(rating - list_dot_product(user_vector, movie_vector), 2))) AS rmse
FROM arrivals LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (item_id)
GROUP BY arrival_day
