WITH current AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent) FROM availabilities WHERE sqft > 0 AND NOT isnan(sqft) AND (apartment, retrieved) IN (SELECT (apartment, max(retrieved)) FROM availabilities GROUP BY apartment)),
     pairs AS (SELECT s.id, s.apartment, s.unit, s.sqft, s.rent, CAST(row_number() OVER (PARTITION BY s.id ORDER BY abs(s.sqft - c.sqft), c.id) AS INTEGER) AS rank, c.id AS comp_id, c.apartment AS comp_apartment, c.unit AS comp_unit, c.sqft AS comp_sqft, c.rent AS comp_rent, c.rent / c.sqft AS comp_rent_per_sqft FROM current s JOIN current c ON s.beds = c.beds AND s.apartment <> c.apartment AND c.rent IS NOT NULL)
SELECT * FROM pairs WHERE rank <= 5
