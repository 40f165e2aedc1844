WITH unrated AS (
  FROM every_prediction ANTI JOIN history USING (user_id, item_id)
  ANTI JOIN (FROM arrivals WHERE user_id = 0) USING (user_id, item_id)),
answers AS (
  SELECT DISTINCT 'requested' AS kind, user_id, item_id,
         list_dot_product(user_vector, movie_vector) AS prediction
  FROM score_requests JOIN user_vectors USING (user_id) JOIN movie_vectors USING (item_id)
  UNION ALL
  SELECT 'top', user_id, item_id, prediction FROM unrated
  UNION ALL
  SELECT 'filtered', user_id, item_id, prediction FROM unrated
  WHERE user_id = 0 AND item_id IN (SELECT item_id FROM history WHERE rated_sec >= 1733011200)
    AND item_id IN (SELECT item_id FROM movie_genres WHERE genre IN ('Comedy', 'Sci-Fi')))
SELECT kind, user_id,
       row_number() OVER (PARTITION BY kind, user_id ORDER BY prediction DESC, item_id)::INT AS position,
       item_id, prediction
FROM answers QUALIFY kind = 'requested' OR position <= 15
