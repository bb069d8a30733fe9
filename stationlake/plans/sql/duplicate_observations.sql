-- Station, day and element combinations held more than once, and whether all copies are identical.
WITH g AS (
  SELECT station_id, obs_date, element, count(*) AS n, count(DISTINCT value) AS dv
  FROM obs_silver WHERE station_id IS NOT NULL GROUP BY station_id, obs_date, element HAVING count(*) > 1
), w AS (
  SELECT station_id, obs_date, element, count(*) AS variants FROM (
    SELECT DISTINCT * FROM obs_silver WHERE station_id IS NOT NULL
  ) GROUP BY station_id, obs_date, element
)
SELECT g.station_id, g.obs_date, g.element, g.n AS rows, g.dv AS distinct_values, w.variants = 1 AS exact_repeat
FROM g JOIN w USING (station_id, obs_date, element)
