WITH $bars
SELECT ticker, date AS last_date, close AS last_close, previous_date, previous_close, simple_return AS day_change
FROM bars
QUALIFY date = max(date) OVER (PARTITION BY ticker)
