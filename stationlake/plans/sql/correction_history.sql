WITH lines AS (
  SELECT source_file, CAST(NULL AS TIMESTAMPTZ) AS delivered_at, station_id, obs_date, element, value, q_flag
  FROM obs_bronze WHERE starts_with(source_file, 'landing/')
  UNION ALL
  SELECT source_file, delivered_at, station_id, obs_date, element, value, q_flag FROM obs_redelivered
),
typed AS (
  SELECT station_id, element, delivered_at, coalesce(q_flag, '') = '' AS passed,
    CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS value,
    regexp_extract(source_file, '/([0-9]{4}/[0-9]{2})/', 1) AS folder
  FROM lines
),
kept AS (
  SELECT * FROM typed
  WHERE passed AND value IS NOT NULL AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW') AND strftime(obs_date, '%Y/%m') = folder
),
versions AS (
  SELECT folder, delivered_at, lag(delivered_at) OVER (PARTITION BY folder ORDER BY delivered_at) AS before
  FROM (SELECT DISTINCT folder, delivered_at FROM kept WHERE delivered_at IS NOT NULL)
),
readings AS (
  SELECT DISTINCT folder, station_id, obs_date, element FROM kept WHERE station_id <> ''
),
held AS (
  SELECT station_id, obs_date, element, delivered_at, list_sort(list_distinct(list(value))) AS found
  FROM kept WHERE station_id <> '' GROUP BY ALL
),
compared AS (
  SELECT r.station_id, r.obs_date, r.element, v.delivered_at, b.found AS values_before, a.found AS values_after
  FROM versions v JOIN readings r USING (folder)
  LEFT JOIN held b ON b.station_id = r.station_id AND b.obs_date = r.obs_date AND b.element = r.element AND b.delivered_at IS NOT DISTINCT FROM v.before
  LEFT JOIN held a ON a.station_id = r.station_id AND a.obs_date = r.obs_date AND a.element = r.element AND a.delivered_at = v.delivered_at
)
SELECT station_id, obs_date, element, delivered_at,
  CASE WHEN values_before IS NULL THEN 'added' WHEN values_after IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
  values_before, values_after
FROM compared WHERE values_before IS DISTINCT FROM values_after
