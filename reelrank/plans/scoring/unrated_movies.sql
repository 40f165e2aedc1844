SELECT 0::BIGINT AS user_id, item_id, title
FROM movies
WHERE item_id NOT IN (SELECT item_id FROM all_ratings a WHERE a.user_id = 0)
