-- Per Silver month directory with data: data files, bytes, files under 32 MiB and mean file size.
WITH o AS (
  SELECT object_key, size_bytes,
    CAST(regexp_extract(object_key, '^silver/noaa_parquet/year=([0-9]+)/month=([0-9]+)/', 1) AS INTEGER) AS year,
    CAST(regexp_extract(object_key, '^silver/noaa_parquet/year=([0-9]+)/month=([0-9]+)/', 2) AS INTEGER) AS month,
    string_split(object_key, '/')[-1] AS name,
    list_contains(string_split(object_key, '/'), '_temporary') AS tmp
  FROM lake_objects WHERE regexp_matches(object_key, '^silver/noaa_parquet/year=[0-9]+/month=[0-9]+/')
), d AS (
  SELECT * FROM o WHERE ends_with(object_key, '.parquet') AND size_bytes > 0 AND NOT starts_with(name, '_')
    AND NOT starts_with(name, '.') AND NOT tmp
)
SELECT year, month, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
  count(*) FILTER (WHERE size_bytes < 33554432) AS small_files,
  CAST(sum(size_bytes) AS DOUBLE) / count(*) AS mean_file_bytes
FROM d GROUP BY year, month
