WITH judged AS (
    SELECT *, CASE
        WHEN ticker IS NULL THEN 'null_ticker'
        WHEN date IS NULL THEN 'null_date'
        WHEN if(isnan(close), NULL, close) IS NULL THEN 'null_close'
        WHEN row_number() OVER (
            PARTITION BY load_date, ticker, date, if(isnan(close), NULL, close) IS NULL
            ORDER BY load_ts DESC, close DESC, volume DESC, open DESC, high DESC, low DESC
        ) > 1 THEN 'duplicate'
        ELSE 'published'
    END AS outcome
    FROM silver_bars
)
SELECT * FROM judged WHERE outcome <> 'published'
UNION ALL
SELECT * REPLACE (
    if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
    coalesce(volume, 0) AS volume
)
FROM judged WHERE outcome = 'published'
