WITH audited AS (
  SELECT 'ratings' AS origin, user_id, item_id, rating, rated_sec FROM ratings
  UNION ALL
  SELECT 'new_ratings', user_id, item_id, rating, rated_sec FROM new_ratings),
conflicts AS (
  SELECT origin FROM audited GROUP BY origin, user_id, item_id HAVING count(DISTINCT rating) > 1)
SELECT source, count(origin) AS n_rows,
       count(origin) FILTER (rating IS NULL) AS n_null_rating,
       count(origin) FILTER (rating NOT BETWEEN 0.5 AND 5) AS n_off_scale,
       count(origin) FILTER (rating BETWEEN 0.5 AND 5 AND rating * 2 <> floor(rating * 2))
         AS n_off_step,
       count(origin) FILTER (rated_sec IS NULL) AS n_null_time,
       n_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM audited) d WHERE d.origin = source)
         AS n_copies,
       (SELECT count(*) FROM conflicts c WHERE c.origin = source) AS n_conflicting_pairs
FROM (VALUES ('ratings'), ('new_ratings')) sources(source) LEFT JOIN audited ON origin = source
GROUP BY source
