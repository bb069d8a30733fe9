-- Per station, calendar month and element: years, readings and long-term mean in C or mm.
SELECT station_id, CAST(month AS INTEGER) AS month, element, count(DISTINCT year) AS years, count(*) AS readings,
  CAST(sum(value) AS DOUBLE) / (count(*) * CASE WHEN element = 'SNOW' THEN 1.0 ELSE 10.0 END) AS mean_value
FROM obs_silver WHERE station_id IS NOT NULL GROUP BY station_id, month, element
