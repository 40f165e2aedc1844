SELECT DISTINCT user_id, item_id, list_dot_product(user_vector, movie_vector) AS prediction
FROM score_requests JOIN user_vectors USING (user_id) JOIN movie_vectors USING (item_id)
