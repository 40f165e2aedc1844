WITH known AS (SELECT user_id, item_id, avg(rating) AS opinion FROM history GROUP BY ALL),
newcomers AS (
  SELECT user_id, item_id, avg(rating) AS opinion
  FROM arrivals ANTI JOIN history USING (user_id) GROUP BY ALL),
compared AS (
  SELECT n.user_id, k.user_id AS other_user_id, count(*) AS n_common,
         avg(abs(n.opinion - k.opinion)) AS mean_gap
  FROM newcomers n JOIN known k USING (item_id)
  GROUP BY n.user_id, k.user_id
  HAVING count(*) >= 5)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(mean_gap, 12), other_user_id)::INT
         AS position,
       other_user_id, n_common, mean_gap
FROM compared
QUALIFY position <= 15
