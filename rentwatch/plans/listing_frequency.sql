WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities)
SELECT apartment, unit, count(DISTINCT retrieved_date) AS n_days, min(retrieved_date) AS first_seen,
       max(retrieved_date) AS last_seen, count(*) AS n_rows
FROM h GROUP BY apartment, unit
