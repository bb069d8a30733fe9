-- Per two-character country prefix of the station id: distinct stations and rows.
SELECT substr(station_id, 1, 2) AS country_code, count(DISTINCT station_id) AS stations, count(*) AS rows
FROM obs_bronze WHERE station_id IS NOT NULL AND station_id <> ''
GROUP BY 1
