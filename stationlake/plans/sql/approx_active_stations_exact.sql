-- Exact distinct stations and rows per year and month, the figures the approximate count estimates.
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(DISTINCT station_id) AS stations,
  count(*) AS rows
FROM obs_silver WHERE station_id IS NOT NULL GROUP BY year, month
