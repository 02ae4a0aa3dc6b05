WITH runs AS (SELECT apartment, retrieved, row_number() OVER b AS run_no, lead(retrieved) OVER b AS next_run FROM (SELECT DISTINCT apartment, retrieved FROM availabilities) WINDOW b AS (PARTITION BY apartment ORDER BY retrieved)),
     seen AS (SELECT *, CASE WHEN isnan(rent) THEN NULL ELSE rent END AS asked, CASE WHEN available_date > CAST(retrieved AS DATE) THEN available_date END AS move_in FROM availabilities QUALIFY row_number() OVER (PARTITION BY apartment, unit, retrieved ORDER BY id DESC) = 1),
     valued AS (SELECT seen.*, run_no, next_run, row(plan, bedrooms, beds, baths, sqft, asked, move_in) AS now FROM seen JOIN runs USING (apartment, retrieved)),
     started AS (SELECT *, CASE WHEN lag(run_no) OVER u = run_no - 1 AND lag(now) OVER u IS NOT DISTINCT FROM now THEN 0 ELSE 1 END AS starts FROM valued WINDOW u AS (PARTITION BY apartment, unit ORDER BY run_no)),
     numbered AS (SELECT *, sum(starts) OVER (PARTITION BY apartment, unit ORDER BY run_no) AS version FROM started)
SELECT apartment, unit, min(retrieved) AS valid_from, arg_max(row(next_run), run_no)[1] AS valid_to, count(*) AS n_runs, any_value(plan) AS plan, any_value(bedrooms) AS bedrooms, any_value(beds) AS beds, any_value(baths) AS baths, any_value(sqft) AS sqft, any_value(asked) AS rent, any_value(move_in) AS move_in FROM numbered GROUP BY apartment, unit, version
