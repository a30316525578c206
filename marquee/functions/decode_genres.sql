-- Genre ids replaced by the comma-joined names from the dictionary.
WITH names AS (SELECT list(struct_pack(k := genre_id, v := name)) AS d FROM genre_names)
SELECT batch_id, position,
       CASE WHEN genre_ids IS NULL THEN 'Unknown' ELSE array_to_string(list_transform(genre_ids,
           lambda g: coalesce(list_extract(list_filter(names.d, lambda e: e.k = g), 1).v, 'Unknown')), ', ') END AS genres
FROM bronze_movies, names
