WITH $curated
SELECT * FROM silver_bars WHERE load_date <> '2015-12-11'
UNION ALL
SELECT * FROM curated WHERE load_date = '2015-12-11'
