SELECT ticker, date, open, high, low, close, coalesce(s.volume, 0) AS volume, load_ts, load_date
FROM silver_bars s
WHERE ticker IS NOT NULL AND date IS NOT NULL AND NOT isnan(close)
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY load_date DESC, load_ts DESC, close DESC, s.volume DESC, open DESC, high DESC,
    low DESC
) = 1
