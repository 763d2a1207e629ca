WITH drifted_symbols AS (SELECT ticker FROM ($gold_feed_drift) WHERE drifted > 0),
early_symbols AS (SELECT ticker FROM ($off_calendar_symbols) WHERE dated_early),
wanted AS (
    SELECT 'drift' AS reason, ticker, min(date) AS start_date, max(date) + 1 AS end_date
    FROM gold_prices SEMI JOIN drifted_symbols USING (ticker)
    GROUP BY ticker
    UNION ALL
    SELECT 'gap', ticker, start_date, end_date
    FROM ($missing_bar_ranges)
    WHERE ticker NOT IN (FROM drifted_symbols UNION FROM early_symbols)
),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY reason, start_date, end_date ORDER BY ticker) + 499) // 500 AS part
    FROM wanted
)
SELECT reason, start_date, end_date, part, string_agg(ticker, ',' ORDER BY ticker) AS tickers, '1d' AS bar_interval
FROM numbered
GROUP BY reason, start_date, end_date, part
