WITH senders AS (SELECT DISTINCT user_id FROM arrivals),
scored AS (
  SELECT user_id, item_id, if(user_vector IS NULL, 'mean_rating', 'model') AS source,
         coalesce(list_dot_product(user_vector, movie_vector), avg_rating) AS score
  FROM senders LEFT JOIN user_vectors USING (user_id), eligible)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id)::INT
         AS position,
       item_id, score, source
FROM scored ANTI JOIN all_ratings USING (user_id, item_id)
QUALIFY position <= 15
