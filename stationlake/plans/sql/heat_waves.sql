-- Three or more days in a row above the station's 90th percentile for the calendar month.
WITH days AS (
  SELECT station_id, month, obs_date, max(value) AS high FROM obs_silver
  WHERE element = 'TMAX' AND station_id IS NOT NULL AND value BETWEEN -900 AND 600
  GROUP BY ALL
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY station_id, month) AS known,
    count(*) OVER (PARTITION BY station_id, month ORDER BY high RANGE UNBOUNDED PRECEDING) AS at_or_below
  FROM days
),
usual AS (
  SELECT station_id, month, min(high) AS usual FROM ranked WHERE known >= 30 AND 10 * at_or_below >= 9 * known GROUP BY ALL
),
hot AS (
  SELECT station_id, obs_date, high, high - usual AS excess,
    obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS run
  FROM days JOIN usual USING (station_id, month) WHERE high > usual
)
SELECT station_id, min(obs_date) AS first_day, max(obs_date) AS last_day, CAST(count(*) AS INTEGER) AS days,
  CAST(max(high) AS DOUBLE) / 10 AS peak_c, CAST(sum(excess) AS DOUBLE) / 10 AS excess_degree_days
FROM hot GROUP BY station_id, run HAVING count(*) >= 3
