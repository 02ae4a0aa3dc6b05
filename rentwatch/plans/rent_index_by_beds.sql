WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities), ud AS (SELECT apartment, unit, retrieved_date, arg_max(rent, (retrieved, rent)) AS day_rent, arg_max(beds, (retrieved, rent)) AS beds
  FROM h WHERE rent IS NOT NULL AND rent > 0 GROUP BY ALL),
c AS (SELECT *, ln(day_rent / lag(day_rent) OVER (PARTITION BY apartment, unit ORDER BY retrieved_date)) AS log_change FROM ud),
d AS (SELECT beds, retrieved_date, count(log_change) AS n_pairs, avg(log_change) AS mean_log_change FROM c GROUP BY ALL)
SELECT beds, retrieved_date, n_pairs, mean_log_change,
       100 * exp(sum(coalesce(mean_log_change, 0)) OVER (PARTITION BY beds ORDER BY retrieved_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS rent_index
FROM d
