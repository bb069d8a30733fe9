WITH input AS (
  SELECT station_id, element, year, month, value / 10.0::DOUBLE AS c
  FROM obs_silver
  WHERE element IN ('TMAX', 'TMIN') AND station_id IS NOT NULL AND value BETWEEN -900 AND 600
), normal AS (
  SELECT station_id, element, month, avg(c) AS normal_c
  FROM input WHERE year BETWEEN 2010 AND 2019
  GROUP BY ALL HAVING count(DISTINCT year) >= 5
), departure AS (
  SELECT i.station_id, i.element, i.year, i.month, avg(i.c) - any_value(n.normal_c) AS d
  FROM input i JOIN normal n USING (station_id, element, month)
  GROUP BY ALL
)
SELECT substr(station_id, 1, 2) AS country_code, year, month, element, count(*) AS stations, round(avg(d), 6) AS departure_c
FROM departure GROUP BY ALL
