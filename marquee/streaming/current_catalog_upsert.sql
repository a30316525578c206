-- Newest snapshot per movie over the whole history.
SELECT id, title, genres, popularity, vote_average, vote_count, ingestion_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST, vote_count DESC NULLS LAST, popularity DESC NULLS LAST, vote_average DESC NULLS LAST, genres DESC NULLS LAST, title DESC NULLS LAST) AS rn
    FROM silver_snapshots WHERE ingestion_timestamp IS NOT NULL
) WHERE rn = 1
