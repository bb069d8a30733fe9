-- Per year: distinct stations, rows, sorted distinct elements and distinct countries.
SELECT CAST(year AS INTEGER) AS year, count(DISTINCT station_id) AS active_stations, count(*) AS total_records,
  list_sort(list_distinct(list(element))) AS elements_covered, count(DISTINCT country_code) AS countries_covered
FROM obs_silver GROUP BY year ORDER BY year
