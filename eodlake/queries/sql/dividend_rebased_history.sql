WITH $bars,
served_days AS (
    SELECT ticker, date::DATE AS day,
           first(close ORDER BY date, close DESC) FILTER (isfinite(close) AND close > 0) AS served_close,
           max(dividends) FILTER (isfinite(dividends) AND dividends > 0) AS paid,
           max(stock_splits) FILTER (isfinite(stock_splits) AND stock_splits > 0) AS split
    FROM price_feed
    WHERE bar_interval = '1d' AND date IS NOT NULL
    GROUP BY ALL
),
adjustments AS (
    SELECT d.ticker, d.day,
           coalesce(d.split, 1) / if(d.paid < earlier.served_close, 1 - d.paid / earlier.served_close, 1) AS ratio
    FROM served_days d
    ASOF LEFT JOIN (FROM served_days WHERE served_close IS NOT NULL) earlier
        ON earlier.ticker = d.ticker AND d.day > earlier.day
)
SELECT b.ticker, date, close, coalesce(product(ratio), 1) AS factor, close / factor AS adjusted_close
FROM bars b LEFT JOIN adjustments e ON e.ticker = b.ticker AND day > date AND day::VARCHAR >= load_ts[:10]
GROUP BY b.ticker, date, close
