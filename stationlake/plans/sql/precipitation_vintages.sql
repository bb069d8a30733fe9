-- What each report knew of each month: its newest usable redelivery, or else the first deliveries' files there by then.
WITH reports AS (
  SELECT (day + INTERVAL 1 DAY + INTERVAL 6 HOUR) AT TIME ZONE 'UTC' AS reported_at, day
  FROM (SELECT unnest(generate_series(TIMESTAMP '2020-02-01', TIMESTAMP '2022-03-01', INTERVAL 1 MONTH)) AS day)
),
lines AS (
  SELECT source_file, CAST(NULL AS TIMESTAMPTZ) AS delivered_at, station_id, obs_date, element, value, q_flag
  FROM obs_bronze WHERE starts_with(source_file, 'landing/')
  UNION ALL
  SELECT source_file, delivered_at, station_id, obs_date, element, value, q_flag FROM obs_redelivered
),
typed AS (
  SELECT source_file, delivered_at, nullif(station_id, '') AS station_id, element, coalesce(q_flag, '') = '' AS passed,
    CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS value,
    regexp_extract(source_file, '/([0-9]{4}/[0-9]{2})/', 1) AS folder
  FROM lines
),
kept AS (
  SELECT *, try_strptime(folder || '/01', '%Y/%m/%d') AS began FROM typed
  WHERE passed AND value IS NOT NULL AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW') AND strftime(obs_date, '%Y/%m') = folder
),
newest AS (
  SELECT reported_at, folder, max(delivered_at) AS delivered_at
  FROM (SELECT DISTINCT folder, began, delivered_at FROM kept WHERE delivered_at IS NOT NULL)
  JOIN reports ON delivered_at <= reported_at AND began < day GROUP BY ALL
),
arrived AS (SELECT source_file, min(arrived_at) AS arrived_at FROM file_arrivals GROUP BY ALL),
known AS (
  SELECT reported_at, k.* FROM kept k JOIN newest USING (folder, delivered_at)
  UNION ALL
  SELECT reported_at, k.* FROM kept k JOIN arrived USING (source_file) JOIN reports ON arrived_at <= reported_at AND began < day
  WHERE delivered_at IS NULL AND NOT EXISTS (FROM newest n WHERE n.folder = k.folder AND n.reported_at = reports.reported_at)
)
SELECT reported_at, CAST(year(began) AS INTEGER) AS year, CAST(month(began) AS INTEGER) AS month, element,
  CAST(sum(CASE WHEN element = 'SNOW' THEN 10 * CAST(value AS BIGINT) ELSE value END) AS DOUBLE) / 10 AS total_mm,
  count(DISTINCT station_id) AS station_count, count(*) AS record_count
FROM known WHERE element IN ('PRCP', 'SNOW') GROUP BY ALL
