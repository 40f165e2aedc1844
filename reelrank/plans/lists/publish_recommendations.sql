SELECT user_id, place::INT AS position, item_id, title, prediction, n_ratings
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS place
      FROM candidates
      QUALIFY place <= 15)
JOIN movies USING (item_id)
