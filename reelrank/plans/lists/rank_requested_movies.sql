WITH scored AS (
  SELECT DISTINCT user_id, item_id, title, list_dot_product(user_vector, movie_vector) AS prediction
  FROM score_requests JOIN user_vectors USING (user_id) JOIN movie_vectors USING (item_id)
  JOIN movies USING (item_id))
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id)::INT AS position,
       item_id, title, prediction
FROM scored
QUALIFY position <= 15
