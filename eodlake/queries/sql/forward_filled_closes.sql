WITH $bars,
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker),
panel AS (SELECT ticker, date FROM spans JOIN trading_days ON date BETWEEN first_date AND last_date)
SELECT p.ticker, p.date, close, b.date AS source_date, b.date < p.date AS filled
FROM panel p ASOF JOIN bars b ON p.ticker = b.ticker AND p.date >= b.date
