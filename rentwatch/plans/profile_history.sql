SELECT CAST(1 AS INTEGER) AS position, 'id' AS column_name, 'bigint' AS dtype, count(id) AS n_non_null, count(*) AS n_rows FROM availabilities
UNION ALL SELECT 2, 'apartment', 'string', count(apartment), count(*) FROM availabilities
UNION ALL SELECT 3, 'plan', 'string', count(plan), count(*) FROM availabilities
UNION ALL SELECT 4, 'unit', 'string', count(unit), count(*) FROM availabilities
UNION ALL SELECT 5, 'bedrooms', 'string', count(bedrooms), count(*) FROM availabilities
UNION ALL SELECT 6, 'beds', 'double', count(CASE WHEN NOT isnan(beds) THEN beds END), count(*) FROM availabilities
UNION ALL SELECT 7, 'baths', 'double', count(CASE WHEN NOT isnan(baths) THEN baths END), count(*) FROM availabilities
UNION ALL SELECT 8, 'sqft', 'double', count(CASE WHEN NOT isnan(sqft) THEN sqft END), count(*) FROM availabilities
UNION ALL SELECT 9, 'rent', 'double', count(CASE WHEN NOT isnan(rent) THEN rent END), count(*) FROM availabilities
UNION ALL SELECT 10, 'available_date', 'date', count(available_date), count(*) FROM availabilities
UNION ALL SELECT 11, 'retrieved', 'timestamp_ntz', count(retrieved), count(*) FROM availabilities
