WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities)
SELECT CAST(date_trunc('week', retrieved_date) AS DATE) AS period_start, apartment, count(*) AS n_units,
       count(DISTINCT unit) AS n_distinct_units, avg(rent) AS avg_rent, median(rent) AS median_rent
FROM h GROUP BY 1, 2
