-- Raw rows by the first cleaning rule they fail, plus kept rows; all six reasons listed.
WITH typed AS (
  SELECT q_flag, element,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v,
    CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d
  FROM obs_bronze
), reasons AS (
  SELECT CASE
    WHEN NOT (q_flag IS NULL OR q_flag = '') THEN 'quality'
    WHEN v IS NULL THEN 'missing_value'
    WHEN d IS NULL THEN 'bad_date'
    WHEN year(d) NOT BETWEEN 2010 AND 2019 THEN 'out_of_range'
    WHEN element IS NULL OR element NOT IN ('TMAX', 'TMIN', 'PRCP', 'SNOW') THEN 'other_element'
    ELSE 'kept' END AS reason
  FROM typed
), names(reason) AS (
  VALUES ('quality'), ('missing_value'), ('bad_date'), ('out_of_range'), ('other_element'), ('kept')
)
SELECT n.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM names n LEFT JOIN reasons r ON r.reason = n.reason
GROUP BY n.reason
