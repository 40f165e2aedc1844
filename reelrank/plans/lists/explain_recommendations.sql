WITH lists AS (
  SELECT user_id, item_id,
         row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS place
  FROM candidates SEMI JOIN arrivals USING (user_id)
  QUALIFY place <= 15),
directed AS (SELECT * FROM movie_vectors WHERE list_dot_product(movie_vector, movie_vector) > 0),
reasons AS (
  SELECT DISTINCT ON (l.user_id, l.item_id) l.user_id, l.item_id, r.item_id AS because_item_id,
         list_cosine_similarity(a.movie_vector, b.movie_vector) AS similarity
  FROM lists l JOIN all_ratings r ON r.user_id = l.user_id AND r.rating >= 4
  JOIN directed a ON a.item_id = l.item_id JOIN directed b ON b.item_id = r.item_id
  ORDER BY round(similarity, 12) DESC, because_item_id)
SELECT user_id, place::INT AS position, item_id, because_item_id, similarity
FROM lists LEFT JOIN reasons USING (user_id, item_id)
