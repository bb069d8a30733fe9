-- Per year: coverage total rows against temperature and precipitation record counts.
WITH cov AS (SELECT year, count(*) AS total_records FROM obs_silver GROUP BY year),
t AS (SELECT year, count(*) AS n FROM obs_silver WHERE element IN ('TMAX', 'TMIN') GROUP BY year),
p AS (SELECT year, count(*) AS n FROM obs_silver WHERE element IN ('PRCP', 'SNOW') GROUP BY year)
SELECT CAST(cov.year AS INTEGER) AS year, CAST(total_records AS BIGINT) AS total_records,
  CAST(coalesce(t.n, 0) AS BIGINT) AS temperature_records, CAST(coalesce(p.n, 0) AS BIGINT) AS precipitation_records,
  total_records = coalesce(t.n, 0) + coalesce(p.n, 0) AS consistent
FROM cov LEFT JOIN t ON t.year = cov.year LEFT JOIN p ON p.year = cov.year
