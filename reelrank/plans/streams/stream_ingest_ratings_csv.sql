WITH judged AS (
  SELECT try_cast(field[3] AS DOUBLE) AS rating,
         CASE WHEN line = 'userId,movieId,rating,timestamp' THEN 'header'
              WHEN len(field) < 3 THEN 'too_few_fields'
              WHEN NOT regexp_matches(line, '^[0-9]{1,18},[0-9]{1,18},') THEN 'bad_id'
              WHEN regexp_full_match(field[3], '[0-9]+(\.[0-9]+)?') AND rating BETWEEN 0.5 AND 5
              THEN 'stored' ELSE 'bad_rating' END AS outcome
  FROM plain_lines WHERE file_name = 'ratings.csv')
SELECT outcome, count(*) AS n_lines, avg(rating) FILTER (outcome = 'stored') AS avg_rating
FROM judged
GROUP BY outcome
