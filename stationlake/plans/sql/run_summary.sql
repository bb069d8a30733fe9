-- Silver rows and the row counts of the three Gold tables, labelled with the period 2020-04.
SELECT 2020 AS year, 4 AS month, (SELECT count(*) FROM obs_silver) AS silver_rows,
  (SELECT count(*) FROM (SELECT DISTINCT year, element FROM obs_silver WHERE element IN ('TMAX', 'TMIN'))) AS temperature_rows,
  (SELECT count(*) FROM (SELECT DISTINCT year, month, element FROM obs_silver WHERE element IN ('PRCP', 'SNOW'))) AS precipitation_rows,
  (SELECT count(DISTINCT year) FROM obs_silver) AS coverage_rows
