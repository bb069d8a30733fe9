-- Silver readings in degrees C or mm.
SELECT station_id, obs_date, element,
  CASE WHEN element = 'SNOW' THEN CAST(value AS DOUBLE) ELSE value / 10.0 END AS metric_value,
  CASE WHEN element IN ('TMAX', 'TMIN') THEN 'C' WHEN element IN ('PRCP', 'SNOW') THEN 'mm' END AS unit
FROM obs_silver
