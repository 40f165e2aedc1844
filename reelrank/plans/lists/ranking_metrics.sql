WITH relevant AS (
  SELECT DISTINCT user_id, item_id
  FROM arrivals SEMI JOIN user_factors USING (user_id) ANTI JOIN history USING (user_id, item_id)
  WHERE rating >= 4),
judged AS (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY user_id),
lists AS (
  SELECT user_id, min_ratings, item_id,
         row_number() OVER (PARTITION BY user_id, min_ratings ORDER BY prediction DESC, item_id)
           AS place
  FROM every_prediction SEMI JOIN judged USING (user_id) ANTI JOIN history USING (user_id, item_id)
  JOIN thresholds ON n_ratings >= min_ratings
  QUALIFY place <= 15),
per_user AS (
  SELECT user_id, min_ratings, n_relevant, count(place) AS hits,
         coalesce(sum(1 / log2(place + 1)), 0) AS gain
  FROM (SELECT * FROM judged, thresholds)
  LEFT JOIN (SELECT * FROM lists SEMI JOIN relevant USING (user_id, item_id))
    USING (user_id, min_ratings)
  GROUP BY ALL)
SELECT min_ratings, count(user_id) AS n_users, avg(hits / 15) AS precision_at_15,
       avg(hits / n_relevant) AS recall_at_15,
       avg(gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(15, n_relevant))]))
         AS ndcg_at_15
FROM thresholds LEFT JOIN per_user USING (min_ratings)
GROUP BY min_ratings
