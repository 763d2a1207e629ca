WITH reports AS (
    SELECT ticker, date::DATE AS date, load_date, load_ts,
           unnest(['dividend', 'split']) AS action_type, unnest([dividends, stock_splits]) AS value
    FROM bronze_bars
)
SELECT ticker, date, action_type, last(value ORDER BY load_date, load_ts, value) AS amount,
       min(load_date) AS first_load_date, count(DISTINCT load_date) AS loads, count(DISTINCT value) > 1 AS revised
FROM reports
WHERE date IS NOT NULL AND isfinite(value) AND value > 0
GROUP BY ALL
