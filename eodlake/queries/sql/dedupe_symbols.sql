WITH $request_symbols
SELECT r.request_id, CASE WHEN r.tickers IS NOT NULL THEN coalesce(string_agg(ticker, ',' ORDER BY pos),
       '') END AS tickers
FROM ingest_requests r LEFT JOIN symbols s ON s.request_id = r.request_id AND NOT from_default
GROUP BY r.request_id, r.tickers
