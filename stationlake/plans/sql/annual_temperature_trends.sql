-- Mean (half away from zero, 2 decimals, exact), lowest and highest TMAX/TMIN in C and rows per year.
WITH g AS (
  SELECT year, element, CAST(sum(value) AS BIGINT) AS s, count(*) AS n, min(value) AS lo, max(value) AS hi
  FROM obs_silver WHERE element IN ('TMAX', 'TMIN') GROUP BY year, element
)
SELECT CAST(year AS INTEGER) AS year, element,
  CAST(sign(s) * ((20 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_temp_c,
  lo / 10.0 AS min_temp_c, hi / 10.0 AS max_temp_c, CAST(n AS BIGINT) AS record_count
FROM g ORDER BY year, element
