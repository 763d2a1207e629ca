WITH $landed
SELECT * EXCLUDE (bar_interval)
FROM landed f
WHERE bar_interval = '1d' AND date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM gold_prices g WHERE g.ticker = f.ticker AND g.date >= f.date::DATE)
