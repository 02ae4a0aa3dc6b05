SELECT source, retrieved, plan, CAST(0 AS INTEGER) AS level, count(*) AS n_units FROM raw_listings GROUP BY source, retrieved, plan
UNION ALL SELECT source, retrieved, NULL, 1, count(*) FROM raw_listings GROUP BY source, retrieved
UNION ALL SELECT source, NULL, NULL, 2, count(*) FROM raw_listings GROUP BY source
UNION ALL SELECT NULL, NULL, NULL, 3, count(*) FROM raw_listings
