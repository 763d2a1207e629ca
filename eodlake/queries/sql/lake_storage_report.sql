SELECT split_part(object_path, '/', 1) AS bucket,
       CASE split_part(object_path, '/', 2) WHEN 'raw' THEN 'bronze' WHEN 'curated' THEN 'silver' END AS tier,
       regexp_extract(object_path, '/load_date=(\d{4}-\d\d-\d\d)/', 1) AS load_day,
       count(*) AS file_count, sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes,
       count(*) FILTER (coalesce(size_bytes, 0) < 1048576) AS small_files, max(modified_at) AS last_modified
FROM lake_objects
WHERE tier IS NOT NULL AND split_part(object_path, '/', 3) = 'eod'
    AND load_day <> '' AND ends_with(object_path, '.parquet')
GROUP BY ALL
