-- TMAX/TMIN readings more than 4 population standard deviations from the station's calendar-month mean.
WITH r AS (
  SELECT station_id, obs_date, element, month, value / 10.0 AS value_c
  FROM obs_silver WHERE element IN ('TMAX', 'TMIN') AND station_id IS NOT NULL
), s AS (
  SELECT station_id, element, month, count(*) AS n, avg(value_c) AS mean_c, stddev_pop(value_c) AS std_c
  FROM r GROUP BY station_id, element, month
)
SELECT r.station_id, r.obs_date, r.element, r.value_c, s.mean_c, s.std_c, (r.value_c - s.mean_c) / s.std_c AS z
FROM r JOIN s USING (station_id, element, month)
WHERE s.n >= 30 AND s.std_c > 0 AND abs((r.value_c - s.mean_c) / s.std_c) > 4
