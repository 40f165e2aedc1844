SELECT user_id, item_id, title, list_dot_product(user_vector, movie_vector) AS prediction
FROM user_vectors, movie_vectors LEFT JOIN movies USING (item_id)
WHERE user_id = 0 AND item_id = 500
