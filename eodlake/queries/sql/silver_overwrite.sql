WITH $curated
SELECT * FROM curated
UNION ALL
SELECT * FROM silver_bars WHERE load_date NOT IN (SELECT load_date FROM curated)
