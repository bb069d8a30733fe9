WITH input AS (
  SELECT station_id, element, substr(station_id, 1, 2) AS country_code, year, month, value / 10.0::DOUBLE AS c
  FROM obs_silver
  WHERE element IN ('TMAX', 'TMIN') AND station_id IS NOT NULL AND value BETWEEN -900 AND 600
), station AS (
  SELECT station_id, element, country_code, year, avg(c) AS c
  FROM input GROUP BY ALL
  HAVING count(DISTINCT (month - 1) // 3) = 4
), country AS (
  SELECT country_code, element, year, avg(c) AS c FROM input GROUP BY ALL
), slopes AS (
  SELECT s.station_id, s.element, s.country_code, count(*) AS years,
    10 * regr_slope(s.c, s.year) AS slope_c_per_decade, 10 * regr_slope(k.c, s.year) AS country_slope_c_per_decade
  FROM station s JOIN country k USING (country_code, element, year)
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT *, round(slope_c_per_decade - country_slope_c_per_decade, 6) AS departure_c_per_decade FROM slopes
