SELECT user_id, row_number() OVER (ORDER BY prediction DESC, item_id)::INT AS position,
       item_id, title, prediction, n_ratings
FROM candidates JOIN movies USING (item_id)
WHERE user_id = 0
QUALIFY position <= 15
