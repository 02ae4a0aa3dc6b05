WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities)
SELECT retrieved_date, apartment, count(*) AS n_units, count(*) FILTER (WHERE available_date <= retrieved_date + 5) AS n_soon,
       avg(rent) AS avg_rent, median(rent) AS median_rent,
       avg(CASE WHEN rent IS NOT NULL AND sqft > 0 THEN rent / sqft END) AS avg_rent_per_sqft
FROM h GROUP BY retrieved_date, apartment
