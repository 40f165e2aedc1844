WITH tagged AS (
  SELECT item_id, count(*) AS n_rows, sum(length(tag))::BIGINT AS n_characters
  FROM movie_tags GROUP BY item_id),
scored AS (
  SELECT item_id, count(*) AS n_values, avg(relevance) AS avg_relevance
  FROM genome_scores JOIN genome_tags USING (tag_id)
  WHERE relevance BETWEEN 0 AND 1 GROUP BY item_id)
SELECT item_id, nullif(imdb_id, '') AS imdb_id, tmdb_id, coalesce(n_rows, 0) AS n_tag_applications,
       coalesce(n_characters, 0) AS n_tag_characters, coalesce(n_values, 0) AS n_relevances,
       avg_relevance
FROM movie_links FULL JOIN tagged USING (item_id) FULL JOIN scored USING (item_id)
