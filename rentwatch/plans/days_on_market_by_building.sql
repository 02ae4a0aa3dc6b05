WITH h AS (SELECT * REPLACE (CASE WHEN isnan(rent) THEN NULL ELSE rent END AS rent), CAST(retrieved AS DATE) AS retrieved_date FROM availabilities), rd AS (SELECT apartment, retrieved_date AS d, row_number() OVER (PARTITION BY apartment ORDER BY retrieved_date) AS k,
       count(*) OVER (PARTITION BY apartment) AS last_k
     FROM (SELECT DISTINCT apartment, retrieved_date FROM h)),
ud AS (SELECT apartment, unit, retrieved_date AS d, arg_min(beds, (retrieved, id)) AS beds FROM h GROUP BY ALL),
u AS (SELECT ud.*, rd.k, rd.last_k FROM ud JOIN rd USING (apartment, d)),
isl AS (SELECT *, k - row_number() OVER (PARTITION BY apartment, unit ORDER BY k) AS g FROM u),
ep AS (SELECT apartment, unit, min(d) AS first_day, max(d) AS last_day, count(*) AS n_days,
              arg_min(beds, k) AS beds, max(k) AS last_run, max(last_k) AS last_k
       FROM isl GROUP BY apartment, unit, g)
SELECT apartment, beds, count(*) AS n_episodes, avg(last_day - first_day + 1) AS avg_span_days,
       CAST(max(last_day - first_day + 1) AS INTEGER) AS max_span_days
FROM ep WHERE last_run < last_k GROUP BY apartment, beds
