WITH rated AS (FROM history SEMI JOIN movies USING (item_id) WHERE rating % 0.5 = 0),
raters AS (
  SELECT user_id, row_number() OVER (ORDER BY sha256('release:' || user_id)) AS new_id
  FROM (SELECT DISTINCT user_id FROM rated)),
tagged AS (FROM movie_tags JOIN raters USING (user_id) SEMI JOIN movies USING (item_id) WHERE tag != ''),
used AS (SELECT item_id FROM rated UNION SELECT item_id FROM tagged),
records(file_name, line_no, fields) AS (
  SELECT 'ratings.csv', row_number() OVER (ORDER BY new_id, item_id, rating, rated_sec),
         [new_id::TEXT, item_id::TEXT, printf('%.1f', rating), rated_sec::TEXT]
  FROM rated JOIN raters USING (user_id)
  UNION ALL
  SELECT 'tags.csv', row_number() OVER (ORDER BY new_id, item_id, tag, tagged_sec),
         [new_id::TEXT, item_id::TEXT, tag, tagged_sec::TEXT]
  FROM tagged
  UNION ALL
  SELECT 'movies.csv', row_number() OVER (ORDER BY item_id), [item_id::TEXT, title, genres]
  FROM movies JOIN used USING (item_id)
  UNION ALL
  SELECT 'links.csv', row_number() OVER (ORDER BY item_id), [item_id::TEXT, imdb_id, tmdb_id::TEXT]
  FROM movie_links JOIN used USING (item_id)
  UNION ALL
  SELECT 'genome-scores.csv', row_number() OVER (ORDER BY item_id, tag_id, relevance),
         [item_id::TEXT, tag_id::TEXT, replace(printf('%.5f', relevance), 'nan', 'NaN')]
  FROM genome_scores JOIN used USING (item_id)
  UNION ALL
  SELECT 'genome-tags.csv', row_number() OVER (ORDER BY tag_id), [tag_id::TEXT, tag] FROM genome_tags)
SELECT file_name, line_no, array_to_string([
  if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
  FOR f IN fields], ',') AS line
FROM records
