SELECT item_id, title,
       try_cast(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INT) AS release_year,
       [genre FOR genre, place IN pieces
        IF genre NOT IN ('', '(no genres listed)') AND list_position(pieces, genre) = place]
         AS genre_list
FROM (SELECT *, string_split(coalesce(genres, ''), '|') AS pieces FROM movies)
