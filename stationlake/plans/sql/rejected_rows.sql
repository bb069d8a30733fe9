-- Raw rows cleaning drops, with the first rule each fails.
WITH typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v,
    CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d
  FROM obs_bronze
), labelled AS (
  SELECT source_file, station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, CASE
    WHEN NOT (q_flag IS NULL OR q_flag = '') THEN 'quality'
    WHEN v IS NULL THEN 'missing_value'
    WHEN d IS NULL THEN 'bad_date'
    WHEN year(d) NOT BETWEEN 2010 AND 2019 THEN 'out_of_range'
    WHEN element IS NULL OR element NOT IN ('TMAX', 'TMIN', 'PRCP', 'SNOW') THEN 'other_element'
    ELSE 'kept' END AS reason
  FROM typed
)
SELECT * FROM labelled WHERE reason <> 'kept'
