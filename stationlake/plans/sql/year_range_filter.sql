-- Raw rows with a real yyyyMMdd date in 2010..2019.
SELECT * FROM obs_bronze
WHERE regexp_full_match(obs_date, '[0-9]{8}')
  AND year(TRY_CAST(try_strptime(obs_date, '%Y%m%d') AS DATE)) BETWEEN 2010 AND 2019
