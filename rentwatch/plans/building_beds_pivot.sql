WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities), s AS (SELECT * FROM h WHERE retrieved_date = DATE '2024-06-30')
SELECT apartment,
       count(*) FILTER (WHERE beds = 0) AS beds_0, count(*) FILTER (WHERE beds = 1) AS beds_1,
       count(*) FILTER (WHERE beds = 1.5) AS beds_1_5, count(*) FILTER (WHERE beds = 2) AS beds_2,
       count(*) FILTER (WHERE beds = 3) AS beds_3, count(*) FILTER (WHERE beds = 4) AS beds_4
FROM s GROUP BY apartment
