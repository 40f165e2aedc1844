SELECT user_id, item_id,
       CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'invalid'
            WHEN user_vector IS NULL THEN 'cold_user'
            WHEN movie_vector IS NULL THEN 'cold_movie' ELSE 'scored' END AS status,
       list_dot_product(user_vector, movie_vector) AS prediction
FROM score_requests LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (item_id)
