WITH $request_symbols, $runs
SELECT tickers, uploaded, start_date, end_date, bar_interval AS "interval", 'raw/eod' AS prefix, load_ts, load_date
FROM run_manifests
WHERE kept
