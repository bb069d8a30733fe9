-- The ten hottest station-days of each year by daily maximum temperature, ties kept.
WITH d AS (
  SELECT year, station_id, obs_date, max(value) AS tmax FROM obs_silver
  WHERE element = 'TMAX' AND station_id IS NOT NULL GROUP BY year, station_id, obs_date
), r AS (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY tmax DESC) AS rk FROM d
)
SELECT CAST(year AS INTEGER) AS year, CAST(rk AS INTEGER) AS rank, station_id, obs_date, tmax / 10.0 AS tmax_c
FROM r WHERE rk <= 10
