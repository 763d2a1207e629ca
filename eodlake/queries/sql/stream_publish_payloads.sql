WITH $records
SELECT DISTINCT ticker, date, open, high, low, close, volume, load_ts
FROM records
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
