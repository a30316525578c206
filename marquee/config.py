"""Defaults shared by the jobs.  Every function takes these as arguments."""

# Quality gate: a snapshot needs at least this many votes to reach Silver or Gold.
MIN_VOTES = 100

# Gold reads the snapshots stamped within this many days before ``as_of``.
WINDOW_DAYS = 30

# A genre needs at least this many distinct days to get a trend row.
MIN_TREND_DAYS = 2

# Weights of both scores: popularity, rating (on a 0-100 scale) and votes / 100.
POPULARITY_WEIGHT = 0.4
RATING_WEIGHT = 0.4
VOTES_WEIGHT = 0.2

# Bronze object keys the Silver job accepts.
BRONZE_PREFIX = "bronze/popular/"
BRONZE_SUFFIX = ".json"

# Genre names are joined with this separator in Silver's ``genres`` column.
GENRE_SEPARATOR = ", "
UNKNOWN_GENRE = "Unknown"

# The feed's genre dictionary (genre id, English name), used when no
# dictionary table is given.
DEFAULT_GENRES = [
    (28, "Action"),
    (12, "Adventure"),
    (16, "Animation"),
    (35, "Comedy"),
    (80, "Crime"),
    (99, "Documentary"),
    (18, "Drama"),
    (10751, "Family"),
    (14, "Fantasy"),
    (36, "History"),
    (27, "Horror"),
    (10402, "Music"),
    (9648, "Mystery"),
    (10749, "Romance"),
    (878, "Science Fiction"),
    (10770, "TV Movie"),
    (53, "Thriller"),
    (10752, "War"),
    (37, "Western"),
]
