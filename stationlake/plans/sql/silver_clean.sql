-- Raw rows cleaned into Silver for 2010..2019; empty text counts as null.
WITH typed AS (
  SELECT
    nullif(station_id, '') AS station_id,
    CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d,
    element,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v,
    nullif(m_flag, '') AS m_flag, nullif(q_flag, '') AS q_flag, nullif(s_flag, '') AS s_flag,
    nullif(obs_time, '') AS obs_time
  FROM obs_bronze
)
SELECT station_id, d AS obs_date, element, v AS value, m_flag, CAST(NULL AS VARCHAR) AS q_flag, s_flag, obs_time,
  substr(station_id, 1, 2) AS country_code, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM typed
WHERE q_flag IS NULL AND v IS NOT NULL AND d IS NOT NULL AND year(d) BETWEEN 2010 AND 2019
  AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
