WITH liked AS (
  SELECT DISTINCT user_id, item_id FROM history SEMI JOIN genome_scores USING (item_id)
  WHERE rating >= 4),
tastes AS (
  SELECT user_id, tag_id, tag, count(*) AS n_movies,
         avg(if(relevance BETWEEN 0 AND 1, relevance, 0)) AS avg_relevance
  FROM (SELECT * FROM liked, genome_tags) LEFT JOIN genome_scores USING (item_id, tag_id)
  GROUP BY ALL)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(avg_relevance, 12) DESC, tag_id)::INT
         AS position,
       tag_id, tag, avg_relevance, n_movies
FROM tastes
QUALIFY position <= 5
