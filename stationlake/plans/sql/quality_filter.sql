-- Raw rows whose quality flag is null or empty, unchanged.
SELECT * FROM obs_bronze WHERE q_flag IS NULL OR q_flag = ''
