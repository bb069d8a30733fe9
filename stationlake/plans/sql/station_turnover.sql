-- Per year: active, newly appearing and no longer reporting stations.
WITH a AS (SELECT DISTINCT station_id, year FROM obs_silver WHERE station_id IS NOT NULL),
f AS (SELECT station_id, min(year) AS first_year FROM a GROUP BY station_id),
y AS (SELECT DISTINCT year FROM a)
SELECT CAST(y.year AS INTEGER) AS year,
  (SELECT count(*) FROM a WHERE a.year = y.year) AS active,
  (SELECT count(*) FROM f WHERE f.first_year = y.year) AS new_stations,
  (SELECT count(*) FROM a p WHERE p.year = y.year - 1
     AND NOT EXISTS (SELECT 1 FROM a c WHERE c.station_id = p.station_id AND c.year = y.year)) AS lost_stations
FROM y
