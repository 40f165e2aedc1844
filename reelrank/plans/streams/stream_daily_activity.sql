WITH deliveries AS (
  SELECT user_id, item_id, rating, rated_sec, min(arrived_at) AS arrived_at
  FROM arrivals WHERE rated_sec IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(rated_sec * 1000000)::DATE AS rated_day, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
       count(*) FILTER (epoch_us(arrived_at) > (rated_sec + 86400) * 1000000) AS n_late
FROM deliveries
GROUP BY rated_day
