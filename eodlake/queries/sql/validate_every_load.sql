WITH $verdicts
SELECT *, CASE
    WHEN null_tickers > 0 THEN 'Nulls in ticker: ' || null_tickers
    WHEN null_dates > 0 THEN 'Nulls in date: ' || null_dates
    WHEN null_closes > 0 THEN 'Nulls in close: ' || null_closes
    WHEN duplicate_rows > 0 THEN 'Duplicate rows on (ticker,date): ' || duplicate_rows
END AS error
FROM verdicts
