WITH input AS (
  SELECT station_id, element, year, month, value / 10.0::DOUBLE AS c
  FROM obs_silver
  WHERE element IN ('TMAX', 'TMIN') AND station_id IS NOT NULL AND value BETWEEN -900 AND 600
), normal AS (
  SELECT station_id, element, month, avg(c) AS normal_c
  FROM input WHERE year BETWEEN 2010 AND 2019
  GROUP BY ALL HAVING count(DISTINCT year) >= 5
), departure AS (
  SELECT i.station_id, i.element, substr(i.station_id, 1, 2) AS country_code, make_date(i.year, i.month, 1) AS start, avg(i.c) - any_value(n.normal_c) AS x
  FROM input i JOIN normal n USING (station_id, element, month)
  GROUP BY ALL
), series AS (
  SELECT a.station_id, a.element, a.country_code, a.start, a.x - avg(b.x) AS d
  FROM departure a JOIN departure b ON a.country_code = b.country_code AND a.element = b.element AND a.start = b.start AND a.station_id <> b.station_id
  GROUP BY a.station_id, a.element, a.country_code, a.start, a.x
), usable AS (
  SELECT *, count(*) OVER s AS months, (d - avg(d) OVER s) / nullif(stddev_pop(d) OVER s, 0) AS z, stddev_pop(d) OVER s AS spread
  FROM series WINDOW s AS (PARTITION BY station_id, element)
), splits AS (
  SELECT p.station_id, p.element, p.country_code, p.months, p.start, count(*) FILTER (q.start < p.start) AS k,
    avg(q.z) FILTER (q.start < p.start) AS a, avg(q.z) FILTER (q.start >= p.start) AS b,
    avg(q.d) FILTER (q.start >= p.start) - avg(q.d) FILTER (q.start < p.start) AS shift_c
  FROM usable p JOIN usable q USING (station_id, element)
  WHERE p.months >= 24 AND p.spread > 0.000001
  GROUP BY p.station_id, p.element, p.country_code, p.months, p.start
)
SELECT station_id, element, country_code, months, start AS break_month, k * a * a + (months - k) * b * b AS statistic, shift_c
FROM splits WHERE k > 0
QUALIFY row_number() OVER (PARTITION BY station_id, element ORDER BY round(k * a * a + (months - k) * b * b, 9) DESC, k) = 1
