-- Raw rows of TMAX, TMIN, PRCP and SNOW, compared exactly.
SELECT * FROM obs_bronze WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
