-- Longest run of consecutive all-zero PRCP days per station and year, and the start of the earliest such run.
WITH days AS (
  SELECT station_id, year, obs_date FROM obs_silver
  WHERE element = 'PRCP' AND station_id IS NOT NULL
  GROUP BY station_id, year, obs_date HAVING min(value) = 0 AND max(value) = 0
), islands AS (
  SELECT station_id, year, obs_date,
    obs_date - CAST(row_number() OVER (PARTITION BY station_id, year ORDER BY obs_date) AS INTEGER) AS grp
  FROM days
), runs AS (
  SELECT station_id, year, grp, count(*) AS len, min(obs_date) AS start FROM islands GROUP BY station_id, year, grp
)
SELECT station_id, CAST(year AS INTEGER) AS year, CAST(max(len) AS INTEGER) AS longest_dry_days,
  arg_min(start, (-len, start)) AS run_start
FROM runs GROUP BY station_id, year
