WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities)
SELECT id, apartment, beds, CASE WHEN rent IS NOT NULL AND sqft > 0 THEN rent / sqft END AS rent_per_sqft FROM h
