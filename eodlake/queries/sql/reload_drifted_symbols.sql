WITH spans AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date
    FROM gold_prices
    WHERE ticker IN (SELECT ticker FROM ($gold_feed_drift) WHERE drifted > 0)
    GROUP BY ticker
),
quotes AS (
    SELECT ticker, date AS instant, if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
           if(isnan(low), NULL, low) AS low, close, coalesce(volume, 0) AS volume
    FROM price_feed
    WHERE bar_interval = '1d' AND isfinite(close) AND close > 0
)
SELECT ticker, date, open, high, low, close, volume, load_ts FROM gold_prices ANTI JOIN spans USING (ticker)
UNION ALL
SELECT ticker, instant::DATE AS day, open, high, low, close, volume, '2016-01-04T06:00:00+00:00'
FROM quotes JOIN spans USING (ticker)
WHERE day BETWEEN first_date AND last_date
QUALIFY row_number() OVER (
    PARTITION BY ticker, day ORDER BY instant, close DESC, volume DESC, open DESC, high DESC, low DESC
) = 1
