-- Per landing folder and the month its rows are dated in (when that differs): rows, and rows passing the other rules.
WITH r AS (
  SELECT CAST(regexp_extract(source_file, '^landing/([0-9]{4})/(0[1-9]|1[0-2])/', 1) AS INTEGER) AS fy,
    CAST(regexp_extract(source_file, '^landing/([0-9]{4})/(0[1-9]|1[0-2])/', 2) AS INTEGER) AS fm,
    CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d,
    coalesce((q_flag IS NULL OR q_flag = '') AND regexp_full_match(value, '[+-]?[0-9]+')
      AND TRY_CAST(value AS INTEGER) IS NOT NULL AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW'), false) AS loadable
  FROM obs_bronze WHERE regexp_matches(source_file, '^landing/[0-9]{4}/(0[1-9]|1[0-2])/')
)
SELECT fy AS folder_year, fm AS folder_month, CAST(year(d) AS INTEGER) AS dated_year, CAST(month(d) AS INTEGER) AS dated_month,
  count(*) AS rows, count(*) FILTER (WHERE loadable) AS loadable_rows
FROM r WHERE d IS NOT NULL AND (year(d) <> fy OR month(d) <> fm)
GROUP BY ALL
