WITH cells AS (
    SELECT load_date, unnest(['open', 'high', 'low', 'close', 'volume']) AS column_name,
           unnest([open, high, low, close, volume::DOUBLE]) AS value
    FROM silver_bars
)
SELECT load_date, column_name, count(*) AS row_count, count(*) FILTER (value IS NULL) AS nulls,
       count(*) FILTER (NOT isfinite(value)) AS not_finite,
       count(*) FILTER (isfinite(value) AND value <= 0) AS not_positive,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM cells
GROUP BY ALL
