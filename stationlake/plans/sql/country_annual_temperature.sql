-- Per country, year and element: distinct stations, readings and mean temperature in C.
SELECT country_code, CAST(year AS INTEGER) AS year, element, count(DISTINCT station_id) AS stations,
  count(*) AS readings, CAST(sum(value) AS DOUBLE) / (count(*) * 10.0) AS mean_temp_c
FROM obs_silver WHERE element IN ('TMAX', 'TMIN') AND country_code IS NOT NULL
GROUP BY country_code, year, element
