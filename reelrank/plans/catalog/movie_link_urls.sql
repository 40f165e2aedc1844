SELECT item_id,
       'https://site.example/movies/' || item_id AS site_url,
       'http://titles.example/title/tt' || imdb_id || '/' AS imdb_url,
       'https://films.example/movie/' || tmdb_id AS tmdb_url
FROM movie_links
