-- Share of a month's days on which each station reported each element.
WITH d AS (
  SELECT station_id, element, year, month, count(DISTINCT obs_date) AS days
  FROM obs_silver WHERE station_id IS NOT NULL GROUP BY station_id, element, year, month
)
SELECT station_id, element, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, days,
  CAST(day(last_day(make_date(year, month, 1))) AS INTEGER) AS days_in_month,
  days / day(last_day(make_date(year, month, 1))) AS completeness
FROM d
