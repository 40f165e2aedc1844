-- Named subqueries that the statement of any job may use. They favour plainness over speed.
history AS (SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5),
arrivals AS (SELECT * FROM new_ratings WHERE rating BETWEEN 0.5 AND 5),
all_ratings AS (
  SELECT user_id, item_id, rating, rated_sec FROM history
  UNION ALL
  SELECT user_id, item_id, rating, rated_sec FROM arrivals),
movie_stats AS (
  SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM history GROUP BY item_id),
movie_genres AS (
  SELECT DISTINCT item_id, genre
  FROM (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre NOT IN ('', '(no genres listed)')),

user_vectors AS (SELECT user_id, features::DOUBLE[] AS user_vector FROM user_factors),
movie_vectors AS (SELECT item_id, features::DOUBLE[] AS movie_vector FROM item_factors),
eligible AS (
  SELECT * FROM movies JOIN movie_vectors USING (item_id) JOIN movie_stats USING (item_id)
  WHERE n_ratings >= 25),
every_prediction AS NOT MATERIALIZED (
  SELECT user_id, item_id, n_ratings, list_dot_product(user_vector, movie_vector) AS prediction
  FROM user_vectors, eligible),
candidates AS NOT MATERIALIZED (
  SELECT * FROM every_prediction ANTI JOIN all_ratings USING (user_id, item_id)),
thresholds(min_ratings) AS (VALUES (25), (100)),

plain_lines AS (SELECT *, string_split(line, ',') AS field FROM export_lines),
quoted_lines AS (
  SELECT *,
         [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
          FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS field
  FROM export_lines
  WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+')),
export_movies AS (
  SELECT line_id, field[1]::BIGINT AS item_id, field[2] AS title, field[3] AS genres
  FROM quoted_lines
  WHERE file_name = 'movies.csv' AND len(field) = 3 AND regexp_full_match(field[1], '[0-9]{1,18}')),
export_tag_names AS (
  SELECT field[1]::BIGINT AS tag_id, arg_max(field[2], line_id) AS tag
  FROM quoted_lines
  WHERE file_name = 'genome-tags.csv' AND len(field) = 2 AND field[2] IS NOT NULL
    AND regexp_matches(line, '^[0-9]{1,18},')
  GROUP BY ALL),
export_genome AS (
  SELECT item_id, tag_id, tag, relevance
  FROM (SELECT try_cast(field[1] AS BIGINT) AS item_id, try_cast(field[2] AS BIGINT) AS tag_id,
               try_cast(field[3] AS DOUBLE) AS relevance
        FROM plain_lines
        WHERE file_name = 'genome-scores.csv'
          AND regexp_full_match(line, '[0-9]{1,18},[0-9]{1,18},[0-9]+(\.[0-9]+)?'))
  JOIN export_tag_names USING (tag_id)
  WHERE relevance <= 1)
