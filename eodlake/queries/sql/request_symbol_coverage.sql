WITH $request_symbols, $runs
SELECT s.request_id, s.ticker, count(f.date) AS bars, min(f.date::DATE) AS first_date, max(f.date::DATE) AS last_date,
       CASE
           WHEN count(f.date) > 0 THEN 'uploaded'
           WHEN s.ticker NOT IN (SELECT ticker FROM price_feed) THEN 'unknown_symbol'
           WHEN [s.ticker, r.bar_interval] NOT IN (SELECT [ticker, bar_interval] FROM price_feed) THEN 'no_interval'
           ELSE 'out_of_range'
       END AS status
FROM runs r JOIN symbols s USING (request_id) LEFT JOIN fetched f USING (request_id, ticker)
GROUP BY s.request_id, s.ticker, r.bar_interval
