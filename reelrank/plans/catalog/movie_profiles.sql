SELECT item_id, title, imdb_id, tmdb_id, coalesce(n_ratings, 0) AS n_ratings, avg_rating,
       (SELECT count(DISTINCT user_id) FROM movie_tags t WHERE t.item_id = m.item_id) AS n_taggers,
       (SELECT first(tag ORDER BY relevance DESC, tag_id)
        FROM genome_scores s JOIN genome_tags USING (tag_id)
        WHERE s.item_id = m.item_id AND relevance BETWEEN 0 AND 1) AS top_tag
FROM movies m LEFT JOIN movie_links USING (item_id) LEFT JOIN movie_stats USING (item_id)
