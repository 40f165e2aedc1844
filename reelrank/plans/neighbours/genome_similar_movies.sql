WITH profiles AS (
  SELECT item_id, list(if(relevance BETWEEN 0 AND 1, relevance, 0) ORDER BY tag_id) AS profile
  FROM (SELECT * FROM (SELECT DISTINCT item_id FROM genome_scores),
                      (SELECT DISTINCT tag_id FROM genome_scores))
  LEFT JOIN genome_scores USING (item_id, tag_id)
  GROUP BY item_id
  HAVING list_max(profile) > 0),
scored AS (
  SELECT a.item_id, b.item_id AS similar_item_id,
         list_cosine_similarity(a.profile, b.profile) AS similarity
  FROM profiles a JOIN profiles b ON a.item_id <> b.item_id)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id
                          ORDER BY round(similarity, 12) DESC, similar_item_id)::INT AS position,
       similar_item_id, similarity
FROM scored
QUALIFY position <= 15
