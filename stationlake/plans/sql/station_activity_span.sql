-- Per station: first and last day, distinct days, sorted elements and rows.
SELECT station_id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(DISTINCT obs_date) AS active_days,
  list_sort(list_distinct(list(element))) AS elements, count(*) AS rows
FROM obs_silver WHERE station_id IS NOT NULL GROUP BY station_id
