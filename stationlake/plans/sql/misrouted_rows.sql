-- Per monthly landing folder: rows dated inside, before and after its month, and undated rows.
WITH r AS (
  SELECT CAST(regexp_extract(source_file, '^landing/([0-9]{4})/(0[1-9]|1[0-2])/', 1) AS INTEGER) AS fy,
    CAST(regexp_extract(source_file, '^landing/([0-9]{4})/(0[1-9]|1[0-2])/', 2) AS INTEGER) AS fm,
    CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d
  FROM obs_bronze WHERE regexp_matches(source_file, '^landing/[0-9]{4}/(0[1-9]|1[0-2])/')
)
SELECT fy AS folder_year, fm AS folder_month, count(*) AS rows,
  count(*) FILTER (WHERE d IS NULL) AS undated,
  count(*) FILTER (WHERE year(d) = fy AND month(d) = fm) AS dated_inside,
  count(*) FILTER (WHERE d < make_date(fy, fm, 1)) AS dated_before,
  count(*) FILTER (WHERE d >= make_date(fy, fm, 1) + INTERVAL 1 MONTH) AS dated_after
FROM r GROUP BY fy, fm
