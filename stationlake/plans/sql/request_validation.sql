-- Trigger requests validated: JSON object with integer year (4 digits) and month (1..12), optional mode.
WITH r AS (
  SELECT DISTINCT request_id, requested_at, "trigger", trim(payload, E' \t\n\r') AS p FROM load_requests
), j AS (
  SELECT *, CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN p END AS js FROM r
), t AS (
  SELECT *, json_type(js, '$.year') AS yt, json_type(js, '$.month') AS mt, json_type(js, '$.mode') AS modet,
    TRY_CAST(json_extract(js, '$.year') AS BIGINT) AS y, TRY_CAST(json_extract(js, '$.month') AS BIGINT) AS m,
    lower(json_extract_string(js, '$.mode')) AS md
  FROM j
), v AS (
  SELECT *, coalesce(js IS NOT NULL AND yt IN ('BIGINT', 'UBIGINT') AND mt IN ('BIGINT', 'UBIGINT')
    AND y BETWEEN 1000 AND 9999 AND m BETWEEN 1 AND 12
    AND (modet IS NULL OR (modet = 'VARCHAR' AND md IN ('append', 'correct'))), false) AS valid
  FROM t
)
SELECT request_id, requested_at, "trigger", valid,
  CASE WHEN valid THEN coalesce(md, 'append') END AS mode,
  CASE WHEN valid THEN CAST(CASE WHEN "trigger" = 'schedule' AND m = 1 THEN y - 1 ELSE y END AS INTEGER) END AS target_year,
  CASE WHEN valid THEN CAST(CASE WHEN "trigger" = 'schedule' THEN CASE WHEN m = 1 THEN 12 ELSE m - 1 END ELSE m END AS INTEGER) END AS target_month
FROM v
