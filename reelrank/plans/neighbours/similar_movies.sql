WITH scored AS (
  SELECT a.item_id, b.item_id AS similar_item_id,
         list_cosine_similarity(a.movie_vector, b.movie_vector) AS similarity
  FROM movie_vectors a JOIN eligible b ON a.item_id <> b.item_id
  WHERE list_dot_product(a.movie_vector, a.movie_vector) > 0
    AND list_dot_product(b.movie_vector, b.movie_vector) > 0)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id
                          ORDER BY round(similarity, 12) DESC, similar_item_id)::INT AS position,
       similar_item_id, similarity
FROM scored
QUALIFY position <= 15
