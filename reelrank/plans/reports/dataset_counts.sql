SELECT count(*) AS n_ratings,
       (SELECT count(*) FROM movies) AS n_movies,
       (SELECT count(*) FROM movie_tags) AS n_tag_applications,
       (SELECT count(*) FROM (SELECT user_id FROM ratings UNION SELECT user_id FROM movie_tags))
         AS n_users,
       make_timestamp(min(rated_sec) * 1000000) AS first_rated_at,
       make_timestamp(max(rated_sec) * 1000000) AS last_rated_at
FROM ratings
