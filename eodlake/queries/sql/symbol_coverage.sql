WITH $default_range
SELECT pos, ticker, count(date) AS bars, count(date) > 0 AS uploaded
FROM default_symbols LEFT JOIN default_range USING (ticker)
GROUP BY pos, ticker
