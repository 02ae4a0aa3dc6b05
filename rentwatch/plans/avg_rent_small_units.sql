WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities), s AS (SELECT * FROM h WHERE retrieved_date = DATE '2024-06-30')
SELECT apartment, beds, count(rent) AS n, avg(rent) AS avg_rent,
       CASE WHEN count(rent) >= 2 THEN avg(rent) - 1.96 * stddev_samp(rent) / sqrt(count(rent)) END AS ci_low,
       CASE WHEN count(rent) >= 2 THEN avg(rent) + 1.96 * stddev_samp(rent) / sqrt(count(rent)) END AS ci_high
FROM s WHERE beds IN (0, 1, 1.5, 2) GROUP BY apartment, beds
