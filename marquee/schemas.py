"""Schemas of every layer, as Spark types and ordered column lists."""

from pyspark.sql import types as T

# The eleven fields kept from each movie object of a feed page.
MOVIE_FIELDS = [
    ("id", T.LongType()),
    ("title", T.StringType()),
    ("original_title", T.StringType()),
    ("release_date", T.StringType()),
    ("original_language", T.StringType()),
    ("genre_ids", T.ArrayType(T.IntegerType())),
    ("popularity", T.DoubleType()),
    ("vote_average", T.DoubleType()),
    ("vote_count", T.LongType()),
    ("adult", T.BooleanType()),
    ("overview", T.StringType()),
]

# Further keys of a movie object that a history can take up later.
ARTWORK_FIELDS = [
    ("poster_path", T.StringType()),
    ("backdrop_path", T.StringType()),
    ("video", T.BooleanType()),
]

# A Bronze record: the movie fields plus the page it came from and the run stamp.
BRONZE_FIELDS = MOVIE_FIELDS + [
    ("source_page", T.IntegerType()),
    ("ingestion_timestamp", T.StringType()),
]
BRONZE_COLUMNS = [name for name, _ in BRONZE_FIELDS]
MOVIE_COLUMNS = [name for name, _ in MOVIE_FIELDS]

BRONZE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in BRONZE_FIELDS])

# Bronze rows as the Silver job receives them: batch (one file = one run) and order.
BRONZE_BATCH_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType()), T.StructField("position", T.IntegerType())]
    + list(BRONZE_SCHEMA.fields)
)

SILVER_FIELDS = [
    ("id", T.LongType()),
    ("title", T.StringType()),
    ("original_title", T.StringType()),
    ("release_date", T.TimestampNTZType()),
    ("original_language", T.StringType()),
    ("popularity", T.DoubleType()),
    ("vote_average", T.DoubleType()),
    ("vote_count", T.LongType()),
    ("adult", T.BooleanType()),
    ("overview", T.StringType()),
    ("source_page", T.IntegerType()),
    ("ingestion_timestamp", T.TimestampNTZType()),
    ("genres", T.StringType()),
    ("ingestion_date", T.DateType()),
    ("audience_score", T.LongType()),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
PARTITION_COLUMNS = ["year", "month", "day"]
SILVER_TABLE_COLUMNS = SILVER_COLUMNS + PARTITION_COLUMNS

SILVER_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in SILVER_FIELDS]
    + [T.StructField(p, T.StringType()) for p in PARTITION_COLUMNS]
)

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("object_size", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns of the snapshot kept per movie by the latest-per-key step.
LATEST_COLUMNS = ["id", "title", "genres", "popularity", "vote_average", "vote_count", "ingestion_timestamp"]

MOVIE_RANKING_COLUMNS = [
    "id", "title", "genres", "release_date", "original_language", "popularity",
    "vote_average", "vote_count", "ingestion_timestamp", "recommendation_score",
]
OVEREXPOSED_COLUMNS = [
    "id", "title", "genres", "release_date", "popularity", "vote_average", "vote_count",
    "ingestion_timestamp",
]
GENRE_PERFORMANCE_COLUMNS = [
    "genre", "movie_count", "avg_popularity", "max_popularity", "avg_rating", "avg_votes",
    "performance_score",
]
GENRE_TREND_COLUMNS = ["genre", "first_popularity", "last_popularity", "popularity_change", "days_observed"]
