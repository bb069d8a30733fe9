-- Share of a year's days on which each station reported each element.
WITH d AS (
  SELECT station_id, year, element, count(DISTINCT obs_date) AS days
  FROM obs_silver WHERE station_id IS NOT NULL GROUP BY station_id, year, element
)
SELECT station_id, CAST(year AS INTEGER) AS year, element, CAST(days AS BIGINT) AS days,
  CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS days_in_year,
  days / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366.0 ELSE 365.0 END AS completeness
FROM d
