WITH $bars
SELECT ticker, date, close, previous_date, simple_return, ln(close / previous_close) AS log_return,
       close / first(close) OVER (PARTITION BY ticker ORDER BY date) AS growth
FROM bars
