-- Thirty-calendar-day running PRCP total in mm at each station, for each day with PRCP rows.
WITH d AS (
  SELECT station_id, obs_date, sum(value) AS tenths FROM obs_silver
  WHERE element = 'PRCP' AND station_id IS NOT NULL GROUP BY station_id, obs_date
)
SELECT station_id, obs_date,
  sum(tenths) OVER (PARTITION BY station_id ORDER BY obs_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) / 10.0 AS prcp_30d_mm
FROM d
