-- Per Silver month directory: objects under it and whether any is a readable data file.
WITH o AS (
  SELECT object_key, size_bytes,
    CAST(regexp_extract(object_key, '^silver/noaa_parquet/year=([0-9]+)/month=([0-9]+)/', 1) AS INTEGER) AS year,
    CAST(regexp_extract(object_key, '^silver/noaa_parquet/year=([0-9]+)/month=([0-9]+)/', 2) AS INTEGER) AS month,
    string_split(object_key, '/')[-1] AS name,
    list_contains(string_split(object_key, '/'), '_temporary') AS tmp
  FROM lake_objects WHERE regexp_matches(object_key, '^silver/noaa_parquet/year=[0-9]+/month=[0-9]+/')
)
SELECT year, month, count(*) AS objects,
  bool_or(ends_with(object_key, '.parquet') AND size_bytes > 0 AND NOT starts_with(name, '_')
          AND NOT starts_with(name, '.') AND NOT tmp) AS loaded
FROM o GROUP BY year, month
