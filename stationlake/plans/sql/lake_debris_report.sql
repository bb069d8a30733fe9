-- Objects under silver/ that are markers, checksums, failed-write leftovers or empty Parquet files.
WITH o AS (
  SELECT object_key, size_bytes, string_split(object_key, '/') AS parts,
    string_split(object_key, '/')[-1] AS name
  FROM lake_objects WHERE starts_with(object_key, 'silver/')
), k AS (
  SELECT object_key, size_bytes, CASE
    WHEN list_contains(parts, '_temporary') THEN 'temporary'
    WHEN ends_with(object_key, '_$folder$') OR name = '_SUCCESS' THEN 'marker'
    WHEN starts_with(name, '.') AND ends_with(name, '.crc') THEN 'checksum'
    WHEN ends_with(object_key, '.parquet') AND size_bytes = 0 THEN 'empty_data'
  END AS kind FROM o
)
SELECT object_key, kind, size_bytes FROM k WHERE kind IS NOT NULL
