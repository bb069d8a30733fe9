-- Total and mean PRCP/SNOW in mm (exact, rounded half away from zero), stations and rows per month.
WITH g AS (
  SELECT year, month, element,
    CAST(sum(CASE WHEN element = 'SNOW' THEN 10 * CAST(value AS BIGINT) ELSE value END) AS BIGINT) AS t,
    count(*) AS n, count(DISTINCT station_id) AS st
  FROM obs_silver WHERE element IN ('PRCP', 'SNOW') GROUP BY year, month, element
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, element,
  CAST(t AS DOUBLE) / 10 AS total_mm,
  CAST(sign(t) * ((20 * abs(t) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_mm,
  CAST(st AS BIGINT) AS station_count, CAST(n AS BIGINT) AS record_count
FROM g ORDER BY year, month, element
