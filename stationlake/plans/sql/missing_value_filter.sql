-- Raw rows whose value is an optional sign and ASCII digits inside the 32-bit range.
SELECT * FROM obs_bronze
WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
