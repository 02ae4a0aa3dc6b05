WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities)
SELECT id, apartment, plan, unit, bedrooms, beds, baths, sqft, rent, available_date, retrieved FROM h
WHERE (apartment, retrieved) IN (SELECT (apartment, max(retrieved)) FROM h GROUP BY apartment)
