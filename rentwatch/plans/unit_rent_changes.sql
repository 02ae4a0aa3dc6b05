WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities), p AS (SELECT DISTINCT apartment, unit, retrieved, rent FROM h WHERE rent IS NOT NULL),
l AS (SELECT *, lag(rent) OVER (PARTITION BY apartment, unit ORDER BY retrieved, rent) AS old_rent FROM p)
SELECT apartment, unit, retrieved, old_rent, rent AS new_rent, rent - old_rent AS change FROM l
WHERE old_rent IS NOT NULL AND rent <> old_rent
