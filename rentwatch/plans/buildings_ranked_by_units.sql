WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities), s AS (SELECT * FROM h WHERE retrieved_date = DATE '2024-06-30'), c AS (SELECT apartment, count(*) AS n_units FROM s GROUP BY apartment)
SELECT CAST(row_number() OVER (ORDER BY n_units DESC, apartment) AS INTEGER) AS rank, apartment, n_units FROM c
