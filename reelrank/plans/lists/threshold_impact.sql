WITH lists AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, min_ratings
                               ORDER BY prediction DESC, item_id) AS place
  FROM candidates JOIN thresholds ON n_ratings >= min_ratings
  QUALIFY place <= 15)
SELECT user_id,
       count(*) FILTER (min_ratings = 25)::INT AS n_25,
       count(*) FILTER (min_ratings = 100)::INT AS n_100,
       (count(item_id) - count(DISTINCT item_id))::INT AS n_shared,
       avg(prediction) FILTER (min_ratings = 25) AS avg_prediction_25,
       avg(prediction) FILTER (min_ratings = 100) AS avg_prediction_100
FROM user_factors LEFT JOIN lists USING (user_id)
GROUP BY user_id
