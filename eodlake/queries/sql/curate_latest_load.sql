WITH $curated
SELECT * FROM curated WHERE load_date = (SELECT max(load_date) FROM curated)
