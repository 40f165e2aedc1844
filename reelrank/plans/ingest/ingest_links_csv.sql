SELECT field[1]::BIGINT AS item_id, nullif(field[2], '') AS imdb_id,
       nullif(field[3], '')::BIGINT AS tmdb_id
FROM plain_lines
WHERE file_name = 'links.csv' AND regexp_full_match(line, '[0-9]{1,18},[0-9]{0,18},[0-9]{0,18}')
