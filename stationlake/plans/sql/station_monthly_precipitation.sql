-- Rain and snow totals at each station per month, rain days and wet days.
SELECT station_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
  sum(value) FILTER (WHERE element = 'PRCP') / 10.0 AS prcp_mm,
  CAST(sum(value) FILTER (WHERE element = 'SNOW') AS DOUBLE) AS snow_mm,
  count(DISTINCT obs_date) FILTER (WHERE element = 'PRCP') AS prcp_days,
  count(DISTINCT obs_date) FILTER (WHERE element = 'PRCP' AND value > 0) AS wet_days
FROM obs_silver WHERE element IN ('PRCP', 'SNOW') AND station_id IS NOT NULL
GROUP BY station_id, year, month
