WITH spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM gold_prices GROUP BY ticker),
gaps AS (
    SELECT ticker, date FROM spans JOIN trading_days ON date BETWEEN first_date AND last_date
    EXCEPT
    SELECT ticker, date FROM gold_prices
),
offers AS (
    SELECT g.ticker, g.date, if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
           if(isnan(low), NULL, low) AS low,
           close, coalesce(volume, 0) AS volume, f.date AS instant
    FROM gaps g JOIN price_feed f ON f.ticker = g.ticker AND f.date::DATE = g.date
    WHERE bar_interval = '1d' AND NOT isnan(close)
)
SELECT * EXCLUDE (instant), '2016-01-04T06:00:00+00:00' AS load_ts
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY instant, close DESC, volume DESC, open DESC, high DESC, low DESC
) = 1
