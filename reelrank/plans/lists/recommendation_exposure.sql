WITH lists AS (
  SELECT item_id, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS place
  FROM candidates
  QUALIFY place <= 15)
SELECT item_id, n_ratings, count(place) AS n_lists, count(*) FILTER (place = 1) AS n_first,
       avg(place) AS avg_position
FROM eligible LEFT JOIN lists USING (item_id)
GROUP BY item_id, n_ratings
