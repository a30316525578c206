-- Rating times ten, truncated toward zero; null or NaN gives 0.
SELECT batch_id, position,
       CASE WHEN vote_average IS NULL OR isnan(vote_average) THEN 0 ELSE CAST(trunc(vote_average * 10) AS BIGINT) END AS audience_score
FROM bronze_movies
