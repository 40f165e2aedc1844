SELECT problem, item_id, count(*) AS n_rows
FROM (SELECT 'rated_not_listed' AS problem, item_id FROM ratings
      UNION ALL SELECT 'tagged_not_listed', item_id FROM movie_tags
      UNION ALL SELECT 'linked_not_listed', item_id FROM movie_links
      UNION ALL SELECT 'genome_not_listed', item_id FROM genome_scores)
ANTI JOIN movies USING (item_id)
GROUP BY ALL
UNION ALL
SELECT 'no_link', item_id, 0 FROM movies ANTI JOIN movie_links USING (item_id)
UNION ALL
SELECT 'no_rating_or_tag', item_id, 0
FROM movies ANTI JOIN ratings USING (item_id) ANTI JOIN movie_tags USING (item_id)
