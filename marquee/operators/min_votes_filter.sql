-- Bronze rows with at least 100 votes.
SELECT batch_id, position, id, vote_count FROM bronze_movies WHERE vote_count >= 100
