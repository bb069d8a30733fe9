-- Each distinct date text with its strict yyyyMMdd parse and row count.
SELECT obs_date,
  CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS parsed,
  count(*) AS rows
FROM obs_bronze WHERE obs_date IS NOT NULL GROUP BY obs_date
