WITH days AS (SELECT CAST(unnest(generate_series(min(CAST(retrieved AS DATE)), max(CAST(retrieved AS DATE)), INTERVAL 1 DAY)) AS DATE) AS as_of FROM availabilities),
     dates AS (SELECT as_of FROM days WHERE isodow(as_of) = 1),
     latest AS (SELECT as_of, apartment, unit, rent, retrieved AS priced_at FROM dates JOIN availabilities ON CAST(retrieved AS DATE) <= as_of WHERE rent IS NOT NULL AND NOT isnan(rent) QUALIFY row_number() OVER (PARTITION BY as_of, apartment, unit ORDER BY retrieved DESC, id DESC) = 1),
     runs AS (SELECT as_of, apartment, max(retrieved) AS retrieved FROM dates JOIN (SELECT DISTINCT apartment, retrieved FROM availabilities) ON CAST(retrieved AS DATE) <= as_of GROUP BY as_of, apartment),
     listed AS (SELECT DISTINCT as_of, apartment, unit FROM runs JOIN availabilities USING (apartment, retrieved))
SELECT as_of, apartment, unit, rent, priced_at, listed.unit IS NOT NULL AS listed FROM latest LEFT JOIN listed USING (as_of, apartment, unit)
