WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities)
SELECT 'all' AS level, CAST(NULL AS VARCHAR) AS apartment, CAST(NULL AS DOUBLE) AS beds, count(rent) AS n_rents, avg(rent) AS avg_rent, median(rent) AS median_rent FROM h
UNION ALL SELECT 'apartment', apartment, NULL, count(rent), avg(rent), median(rent) FROM h GROUP BY apartment
UNION ALL SELECT 'beds', NULL, beds, count(rent), avg(rent), median(rent) FROM h GROUP BY beds
