-- Least-squares trend of yearly mean TMAX and TMIN in C per decade.
WITH m AS (
  SELECT element, year, CAST(sum(value) AS DOUBLE) / (count(*) * 10.0) AS mean_c
  FROM obs_silver WHERE element IN ('TMAX', 'TMIN') GROUP BY element, year
)
SELECT element, count(*) AS years, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
  CASE WHEN count(*) >= 2 THEN 10 * regr_slope(mean_c, CAST(year AS DOUBLE)) END AS slope_c_per_decade
FROM m GROUP BY element
