-- Raw, kept and dropped rows of a 2010..2019 load and the dropped percentage.
WITH typed AS (
  SELECT q_flag, element,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v,
    CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d
  FROM obs_bronze
), c AS (
  SELECT count(*) AS raw_rows,
    count(*) FILTER (WHERE (q_flag IS NULL OR q_flag = '') AND v IS NOT NULL AND year(d) BETWEEN 2010 AND 2019
                     AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')) AS kept_rows
  FROM typed
)
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(kept_rows AS BIGINT) AS kept_rows,
  CAST(raw_rows - kept_rows AS BIGINT) AS dropped_rows,
  100.0 * (raw_rows - kept_rows) / greatest(raw_rows, 1) AS dropped_pct
FROM c
