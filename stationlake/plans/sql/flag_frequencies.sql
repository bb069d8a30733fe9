-- Occurrences of each non-empty flag value per element and flag kind.
SELECT element, flag_kind, flag, count(*) AS rows FROM (
  SELECT element, 'm_flag' AS flag_kind, m_flag AS flag FROM obs_bronze
  UNION ALL SELECT element, 'q_flag', q_flag FROM obs_bronze
  UNION ALL SELECT element, 's_flag', s_flag FROM obs_bronze
) WHERE flag IS NOT NULL AND flag <> ''
GROUP BY element, flag_kind, flag
