-- Stretches of at least 30 days without a value between two reports of the same element.
WITH d AS (SELECT DISTINCT station_id, element, obs_date FROM obs_silver WHERE station_id IS NOT NULL),
n AS (SELECT *, lead(obs_date) OVER (PARTITION BY station_id, element ORDER BY obs_date) AS nxt FROM d)
SELECT station_id, element, CAST(obs_date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
  CAST(nxt - obs_date - 1 AS INTEGER) AS gap_days
FROM n WHERE nxt IS NOT NULL AND nxt - obs_date - 1 >= 30
