"""Rating scale constants and default parameters shared by all jobs."""

# Ratings range from 0.5 to 5 in half-star steps; four stars or more counts as liked.
MIN_RATING_VALUE = 0.5
MAX_RATING_VALUE = 5.0
RATING_STEP = 0.5
LIKED_RATING_THRESHOLD = 4.0

# User id 0 is never assigned, so it represents a new user, whose initial profile has ten ratings.
NEW_USER_ID = 0
PROFILE_MOVIES = 10

# Recommend 15 movies, each with at least 25 ratings (100 in the stricter scenario).
TOP_N = 15
MIN_RATINGS = 25
MIN_RATINGS_THRESHOLDS = (25, 100)

# Recommendation filters: these genres, or movies rated since 2024-12-01 00:00 UTC.
GENRES = ("Comedy", "Sci-Fi")
RECENT_SINCE = 1_733_011_200

# Target recall for approximate search.
RECALL = 0.95

# Alternating least squares: default rank, candidate ranks for tuning, and shared training settings.
RANK = 8
RANKS = (4, 8, 12)
MAX_ITER = 10
REG_PARAM = 0.1
MODEL_SEED = 5
RMSE_TOLERANCE = 0.02

# Train:validation:test weights for tuning, and train:test weights for the final evaluation.
TUNING_WEIGHTS = (6, 2, 2)
HOLDOUT_WEIGHTS = (7, 3)
SPLIT_SEED = 0

# Fraction of the rating history to sample for cheaper training.
SAMPLE_FRACTION = 0.7
SAMPLE_SEED = 42
