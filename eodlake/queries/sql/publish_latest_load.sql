WITH $verdicts
SELECT * FROM gold_prices
UNION ALL
SELECT * EXCLUDE (load_date) FROM publishable WHERE load_date = (SELECT max(load_date) FROM verdicts)
