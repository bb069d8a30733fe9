-- Rows in Bronze, in the Silver cleaning gives for 2010..2019, and in each Gold table over that Silver.
WITH typed AS (
  SELECT element,
    CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v,
    q_flag
  FROM obs_bronze
), silver AS (
  SELECT element, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month FROM typed
  WHERE (q_flag IS NULL OR q_flag = '') AND v IS NOT NULL AND year(d) BETWEEN 2010 AND 2019
    AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
)
SELECT 'bronze' AS layer, (SELECT count(*) FROM obs_bronze) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'annual_temperature_trends',
  (SELECT count(*) FROM (SELECT DISTINCT year, element FROM silver WHERE element IN ('TMAX', 'TMIN')))
UNION ALL SELECT 'monthly_precipitation',
  (SELECT count(*) FROM (SELECT DISTINCT year, month, element FROM silver WHERE element IN ('PRCP', 'SNOW')))
UNION ALL SELECT 'station_coverage', (SELECT count(DISTINCT year) FROM silver)
