SELECT user_id, item_id, rating, rated_sec,
       count(*) OVER (PARTITION BY user_id, item_id) AS n_received
FROM arrivals
QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                           ORDER BY rated_sec DESC NULLS LAST, rating DESC) = 1
