-- Genre text split at commas, each piece trimmed of spaces.
SELECT id, ingestion_timestamp, list_transform(string_split(genres, ','), lambda g: trim(g, ' ')) AS genre_list
FROM silver_snapshots
