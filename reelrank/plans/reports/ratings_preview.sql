SELECT row_number() OVER (ORDER BY user_id, item_id, rated_sec NULLS LAST, rating NULLS LAST)::INT
         AS position,
       user_id, item_id, rating, rated_sec
FROM ratings
QUALIFY position <= 3
