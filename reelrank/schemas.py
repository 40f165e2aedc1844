"""Explicit schemas for the input tables, so readers do not need schema inference."""

RATINGS = "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_sec BIGINT"
NEW_RATINGS = f"{RATINGS}, arrived_at TIMESTAMP"
MOVIES = "item_id BIGINT, title STRING, genres STRING"
MOVIE_LINKS = "item_id BIGINT, imdb_id STRING, tmdb_id BIGINT"
MOVIE_TAGS = "user_id BIGINT, item_id BIGINT, tag STRING, tagged_sec BIGINT"
GENOME_SCORES = "item_id BIGINT, tag_id BIGINT, relevance DOUBLE"
GENOME_TAGS = "tag_id BIGINT, tag STRING"
USER_FACTORS = "user_id BIGINT, features ARRAY<FLOAT>"
ITEM_FACTORS = "item_id BIGINT, features ARRAY<FLOAT>"
SCORE_REQUESTS = "user_id BIGINT, item_id BIGINT"
EXPORT_LINES = "line_id BIGINT, file_name STRING, line STRING"

TABLES = {
    "ratings": RATINGS,
    "new_ratings": NEW_RATINGS,
    "movies": MOVIES,
    "movie_links": MOVIE_LINKS,
    "movie_tags": MOVIE_TAGS,
    "genome_scores": GENOME_SCORES,
    "genome_tags": GENOME_TAGS,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "score_requests": SCORE_REQUESTS,
    "export_lines": EXPORT_LINES,
}

PAIR_COLUMNS = ["user_id", "item_id"]
TRIPLE_COLUMNS = ["user_id", "item_id", "rating"]
