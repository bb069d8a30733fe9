-- Per Silver month: rows, distinct stations and elements, first and last date.
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS rows,
  count(DISTINCT station_id) AS stations, count(DISTINCT element) AS elements,
  min(obs_date) AS first_date, max(obs_date) AS last_date
FROM obs_silver GROUP BY year, month
