-- Silver rows outside plausible bounds for their element.
SELECT * FROM obs_silver
WHERE (element IN ('TMAX', 'TMIN') AND value NOT BETWEEN -900 AND 600)
   OR (element = 'PRCP' AND value NOT BETWEEN 0 AND 20000)
   OR (element = 'SNOW' AND value NOT BETWEEN 0 AND 2000)
