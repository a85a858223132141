"""Default parameters of the jobs, kept together.

They fix what the standard reports compute; every operator also takes them as arguments.
"""

# Radius of the sphere used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0

# Default query point for venue distances: latitude, longitude in degrees.
QUERY_LAT, QUERY_LON = 55.751244, 37.618423

# Default radius of the venues-within-radius query, in kilometres.
RADIUS_KM = 1.0

# Length of every top-k list.
TOP_K = 10

# Genres covered by the genre reports, and the rating count a film must exceed to be ranked.
CHOSEN_GENRES = ("Drama", "Comedy", "Musical")
MIN_RATINGS_EXCLUSIVE = 10

# Film whose most similar films are reported.
TARGET_FILM = 589

# Appliance reviews rated below this are "low"; products need more reviews than this to rank by mean.
LOW_RATING_BELOW = 3.0
MIN_REVIEWS_EXCLUSIVE = 10

# Train/test split: hash seed and training share in percent (bucket 0..99 below it is training).
SPLIT_SEED = 42
TRAIN_PERCENT = 80

# ALS settings: rank, iterations, regularisation and seed.
ALS_RANK = 10
ALS_ITERATIONS = 10
ALS_REG_PARAM = 0.1
ALS_SEED = 42
# Ratings per block of users or films, above a least number of blocks. Every iteration sends a user's factors to each block
# with a film that the user rated, so more blocks than memory asks for multiply the shuffle.
ALS_BLOCK_RATINGS = 8_000_000
# Settings that model selection compares.
ALS_RANKS = (10, 20)
ALS_REG_PARAMS = (0.05, 0.1, 0.2)

# Weekdays reported by the station demand report (1 = Sunday .. 7 = Saturday).
REPORT_WEEKDAYS = (("wednesday", 4), ("sunday", 1))

# Quantiles of the approximate ride distance query.
DISTANCE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
