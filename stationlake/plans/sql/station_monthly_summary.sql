-- Per station, month and element: readings, days, mean, lowest and highest value in C or mm.
SELECT station_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, element,
  count(*) AS readings, count(DISTINCT obs_date) AS days,
  CAST(sum(value) AS DOUBLE) / (count(*) * CASE WHEN element = 'SNOW' THEN 1.0 ELSE 10.0 END) AS mean_value,
  min(value) / CASE WHEN element = 'SNOW' THEN 1.0 ELSE 10.0 END AS min_value,
  max(value) / CASE WHEN element = 'SNOW' THEN 1.0 ELSE 10.0 END AS max_value
FROM obs_silver WHERE station_id IS NOT NULL GROUP BY station_id, year, month, element
