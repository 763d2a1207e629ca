WITH $request_symbols, $runs
SELECT ticker, date_trunc('millisecond', date) AS date, open, high, low, close, volume, dividends, stock_splits,
       load_ts, load_date
FROM fetched
QUALIFY rank() OVER (PARTITION BY ticker, load_date ORDER BY run_ts DESC, request_id DESC) = 1
