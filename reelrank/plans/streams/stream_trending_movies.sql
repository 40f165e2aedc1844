WITH counted AS (
  SELECT make_timestamp(epoch_us(arrived_at))::DATE - back::INT AS window_start, item_id,
         count(*) AS n_ratings, avg(rating) AS avg_rating
  FROM arrivals, range(7) days(back)
  GROUP BY ALL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_ratings DESC, item_id)::INT
         AS position,
       item_id, n_ratings, avg_rating
FROM counted
QUALIFY position <= 15
