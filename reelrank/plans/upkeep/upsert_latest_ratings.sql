WITH stored AS (
  SELECT DISTINCT ON (user_id, item_id) * FROM history
  ORDER BY rated_sec DESC NULLS LAST, rating DESC),
merged AS (
  SELECT DISTINCT ON (user_id, item_id) * FROM all_ratings
  ORDER BY rated_sec DESC NULLS LAST, rating DESC)
SELECT user_id, item_id, m.rating, m.rated_sec,
       CASE WHEN s.rating IS NULL THEN 'inserted'
            WHEN s.rating = m.rating AND s.rated_sec IS NOT DISTINCT FROM m.rated_sec
            THEN 'unchanged' ELSE 'updated' END AS outcome
FROM merged m LEFT JOIN stored s USING (user_id, item_id)
