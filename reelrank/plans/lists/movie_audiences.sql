SELECT item_id, place::INT AS position, user_id, prediction
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY prediction DESC, user_id) AS place
      FROM candidates
      QUALIFY place <= 15)
