WITH dated AS (
  SELECT *, year(make_timestamp(rated_sec * 1000000))::INT AS rated_year,
         count(*) OVER (PARTITION BY rated_year) AS n_all
  FROM history WHERE rated_sec IS NOT NULL)
SELECT genre, rated_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating, count(*) / max(n_all) AS share
FROM dated JOIN movie_genres USING (item_id)
GROUP BY genre, rated_year
