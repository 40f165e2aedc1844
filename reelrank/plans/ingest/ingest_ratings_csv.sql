SELECT field[1]::BIGINT AS user_id, field[2]::BIGINT AS item_id, field[3]::DOUBLE AS rating,
       CASE WHEN regexp_full_match(field[4], '[0-9]{1,10}')
            THEN make_timestamp(field[4]::BIGINT * 1000000) END AS rated_at
FROM plain_lines
WHERE file_name = 'ratings.csv'
  AND regexp_full_match(field[1], '[0-9]{1,18}') AND regexp_full_match(field[2], '[0-9]{1,18}')
  AND regexp_full_match(field[3], '[0-9]+(\.[0-9]+)?')
  AND try_cast(field[3] AS DOUBLE) BETWEEN 0.5 AND 5
