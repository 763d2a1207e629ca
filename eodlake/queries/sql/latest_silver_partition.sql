WITH paths AS (
    SELECT split_part(object_path, '/', 1) AS bucket, object_path[length(bucket) + 1:] AS below,
           CASE WHEN regexp_full_match(below, '/curated/eod/load_date=\d{4}-\d\d-\d\d/?') THEN below[24:33] END AS day
    FROM lake_objects
)
SELECT bucket, count(DISTINCT day) AS partition_count, max(day) AS latest
FROM paths
WHERE starts_with(below, '/curated/eod/')
GROUP BY bucket
