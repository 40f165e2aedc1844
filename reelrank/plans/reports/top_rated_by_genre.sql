SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(avg_rating, 12) DESC, item_id)::INT
         AS position,
       item_id, title, avg_rating, n_ratings
FROM movie_genres JOIN movies USING (item_id) JOIN movie_stats USING (item_id)
WHERE n_ratings >= 25
QUALIFY position <= 15
