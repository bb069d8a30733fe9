-- One row per station-day: highest TMAX, lowest TMIN and their difference in C.
WITH d AS (
  SELECT station_id, obs_date, max(value) FILTER (WHERE element = 'TMAX') AS tmax,
    min(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM obs_silver WHERE element IN ('TMAX', 'TMIN') AND station_id IS NOT NULL GROUP BY station_id, obs_date
)
SELECT station_id, obs_date, tmax / 10.0 AS tmax_c, tmin / 10.0 AS tmin_c, (tmax - tmin) / 10.0 AS range_c FROM d
