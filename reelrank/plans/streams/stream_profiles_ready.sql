SELECT user_id, count(*) AS n_movies, min(first_at) AS first_seen_at,
       list(first_at ORDER BY first_at)[10] AS ready_at
FROM (SELECT user_id, item_id, make_timestamp(epoch_us(min(arrived_at))) AS first_at
      FROM arrivals ANTI JOIN history USING (user_id) GROUP BY ALL)
GROUP BY user_id
