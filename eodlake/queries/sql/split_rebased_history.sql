WITH $bars,
splits AS (
    SELECT ticker, date::DATE AS day, max(stock_splits) AS ratio
    FROM price_feed
    WHERE bar_interval = '1d' AND isfinite(stock_splits) AND stock_splits > 0
    GROUP BY ALL
)
SELECT b.ticker, date, coalesce(product(ratio), 1) AS factor, close / factor AS adjusted_close,
       volume * factor AS adjusted_volume
FROM bars b LEFT JOIN splits s ON s.ticker = b.ticker AND day > date AND day::VARCHAR >= load_ts[:10]
GROUP BY b.ticker, date, close, volume
