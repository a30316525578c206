-- Bronze rows with both an id and a title.
SELECT batch_id, position, id, title FROM bronze_movies WHERE id IS NOT NULL AND title IS NOT NULL
