WITH $verdicts
SELECT * REPLACE (coalesce(volume, 0) AS volume)
FROM silver_bars
WHERE load_date = (SELECT max(load_date) FROM verdicts) AND load_date IN (SELECT load_date FROM verdicts WHERE passed)
