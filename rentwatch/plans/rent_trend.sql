WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities), d AS (SELECT retrieved_date, beds, avg(rent) AS avg_rent, median(rent) AS median_rent FROM h GROUP BY ALL)
SELECT retrieved_date, beds, avg_rent, median_rent,
       lag(retrieved_date) OVER w AS prev_day,
       avg_rent - lag(avg_rent) OVER w AS avg_change,
       median_rent - lag(median_rent) OVER w AS median_change
FROM d WINDOW w AS (PARTITION BY beds ORDER BY retrieved_date)
