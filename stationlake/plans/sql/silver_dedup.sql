-- Each distinct Silver row once.
SELECT DISTINCT * FROM obs_silver
