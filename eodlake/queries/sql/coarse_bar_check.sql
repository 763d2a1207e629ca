WITH zones AS (SELECT ticker, exchange_zone FROM listings SEMI JOIN pg_timezone_names() ON exchange_zone = name),
quotes AS (
    SELECT ticker, bar_interval, date, close, timezone(coalesce(exchange_zone, 'UTC'), date)::DATE AS day
    FROM price_feed LEFT JOIN zones USING (ticker)
    WHERE date IS NOT NULL AND isfinite(close) AND close > 0
),
coarse AS (
    SELECT ticker, bar_interval, close, if(bar_interval = '1wk', 'week', 'month') AS unit,
           date_trunc(unit, day)::DATE AS period_start
    FROM quotes
    WHERE bar_interval IN ('1wk', '1mo')
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_interval, period_start ORDER BY date, close DESC) = 1
),
compared AS (
    SELECT c.ticker, c.bar_interval, period_start,
           abs(c.close / first(d.close ORDER BY d.day DESC, d.date, d.close DESC) - 1) > 0.001 AS off
    FROM coarse c
    LEFT JOIN quotes d ON d.ticker = c.ticker AND d.bar_interval = '1d' AND date_trunc(unit, d.day) = period_start
    GROUP BY c.ticker, c.bar_interval, period_start, c.close
)
SELECT ticker, bar_interval, count(*) AS periods, count(*) - count(off) AS without_daily,
       count(*) FILTER (off) AS mismatched, min(period_start) FILTER (off) AS first_mismatch
FROM compared
GROUP BY ticker, bar_interval
