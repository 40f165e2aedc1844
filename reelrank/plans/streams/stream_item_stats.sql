SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating, count(*) FILTER (is_new) AS n_new,
       n_ratings - n_new < 25 AND n_ratings >= 25 AS newly_eligible
FROM (SELECT item_id, rating, false AS is_new FROM history
      UNION ALL SELECT item_id, rating, true FROM arrivals)
GROUP BY item_id
