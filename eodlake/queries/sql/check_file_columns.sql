WITH files AS (
    SELECT *, ['date', 'ticker', 'open', 'high', 'low', 'close', 'volume', 'load_ts'] AS required
    FROM lake_objects
    WHERE contains(object_path, '/curated/eod/') AND ends_with(object_path, '.parquet')
)
SELECT object_path,
       array_to_string([name FOR name IN required IF NOT list_contains(column_names, name)] || column_names[:0], ',')
           AS missing_columns,
       array_to_string(list_filter(
           column_names, lambda name, place: NOT list_contains(required, name)
               AND list_position(column_names, name) = place
       ), ',') AS extra_columns,
       coalesce(missing_columns = '', false) AS passed
FROM files
