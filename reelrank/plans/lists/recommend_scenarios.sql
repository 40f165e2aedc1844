SELECT user_id, min_ratings, place::INT AS position, item_id, title, prediction, n_ratings
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, min_ratings
                                   ORDER BY prediction DESC, item_id) AS place
      FROM candidates SEMI JOIN arrivals USING (user_id) JOIN thresholds ON n_ratings >= min_ratings
      QUALIFY place <= 15)
JOIN movies USING (item_id)
