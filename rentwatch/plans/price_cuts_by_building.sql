WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities), p AS (SELECT DISTINCT apartment, unit, retrieved, rent FROM h WHERE rent IS NOT NULL),
l AS (SELECT *, lag(rent) OVER (PARTITION BY apartment, unit ORDER BY retrieved, rent) AS old_rent FROM p),
ch AS (SELECT apartment, retrieved, old_rent, rent - old_rent AS change FROM l WHERE old_rent IS NOT NULL AND rent <> old_rent)
SELECT apartment, CAST(date_trunc('week', CAST(retrieved AS DATE)) AS DATE) AS week_start, count(*) AS n_changes,
       count(*) FILTER (WHERE change < 0) AS n_cuts, count(*) FILTER (WHERE change > 0) AS n_raises,
       avg(change) FILTER (WHERE change < 0) AS avg_cut,
       avg(change / old_rent) FILTER (WHERE change < 0 AND old_rent > 0) AS avg_cut_share
FROM ch GROUP BY ALL
