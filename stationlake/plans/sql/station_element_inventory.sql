-- Per station and element: first and last year and rows.
SELECT station_id, element, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
  count(*) AS rows
FROM obs_silver WHERE station_id IS NOT NULL GROUP BY station_id, element
