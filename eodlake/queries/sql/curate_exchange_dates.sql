WITH zones AS (SELECT ticker, exchange_zone FROM listings WHERE exchange_zone IN (SELECT name FROM pg_timezone_names()))
SELECT timezone(coalesce(exchange_zone, 'UTC'), b.date)::DATE AS date, ticker, open, high, low, close, volume,
       load_ts, load_date, b.date::DATE AS utc_date
FROM bronze_bars b LEFT JOIN zones USING (ticker)
