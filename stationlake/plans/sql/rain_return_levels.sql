WITH maxima AS (
  SELECT station_id, year, max(value) / 10.0::DOUBLE AS mm
  FROM obs_silver
  WHERE element = 'PRCP' AND station_id IS NOT NULL AND value BETWEEN 0 AND 20000
  GROUP BY ALL HAVING count(DISTINCT quarter(obs_date)) = 4
), fitted AS (
  SELECT station_id, count(*) AS years, max(mm) AS highest_mm, stddev_samp(mm) * sqrt(6) / pi() AS beta,
    avg(mm) - 0.5772156649 * stddev_samp(mm) * sqrt(6) / pi() AS mu
  FROM maxima GROUP BY ALL HAVING count(*) >= 5 AND min(mm) < max(mm)
)
SELECT station_id, years, highest_mm, mu - beta * ln(-ln(1 - 1 / 10.0::DOUBLE)) AS level_10y_mm,
  mu - beta * ln(-ln(1 - 1 / 50.0::DOUBLE)) AS level_50y_mm, mu - beta * ln(-ln(1 - 1 / 100.0::DOUBLE)) AS level_100y_mm
FROM fitted
