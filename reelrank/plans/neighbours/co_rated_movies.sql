WITH raters AS (
  SELECT *, count(*) OVER (PARTITION BY item_id) AS n_raters
  FROM (SELECT DISTINCT user_id, item_id FROM history)
  QUALIFY n_raters >= 25),
shared AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_common,
         count(*) / sqrt(max(a.n_raters) * max(b.n_raters)) AS similarity
  FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY a.item_id, b.item_id)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id
                          ORDER BY round(similarity, 12) DESC, other_item_id)::INT AS position,
       other_item_id, n_common, similarity
FROM shared
QUALIFY position <= 15
