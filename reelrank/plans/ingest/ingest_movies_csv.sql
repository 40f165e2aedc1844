SELECT item_id, title, genres FROM export_movies
