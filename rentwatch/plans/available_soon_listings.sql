WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities), s AS (SELECT * FROM h WHERE retrieved_date = DATE '2024-06-30')
SELECT id, apartment, plan, unit, bedrooms, beds, baths, sqft, rent, available_date, retrieved FROM s WHERE available_date <= DATE '2024-06-30' + 5
