SELECT field[1]::BIGINT AS user_id, field[2]::BIGINT AS item_id, field[3] AS tag,
       CASE WHEN regexp_full_match(field[4], '[0-9]{1,10}')
            THEN make_timestamp(field[4]::BIGINT * 1000000) END AS tagged_at
FROM quoted_lines
WHERE file_name = 'tags.csv' AND len(field) = 4
  AND regexp_full_match(field[1], '[0-9]{1,18}') AND regexp_full_match(field[2], '[0-9]{1,18}')
