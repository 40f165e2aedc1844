SELECT user_id, item_id, rating, rated_sec, false AS is_new FROM ratings
UNION ALL
SELECT user_id, item_id, rating, rated_sec, true FROM new_ratings
