WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities)
SELECT retrieved_date, beds, count(*) AS n_units FROM h GROUP BY retrieved_date, beds
