SELECT user_id, item_id, rating, list_dot_product(user_vector, movie_vector) AS prediction,
       pow(rating - prediction, 2) AS squared_error
FROM history JOIN user_vectors USING (user_id) JOIN movie_vectors USING (item_id)
