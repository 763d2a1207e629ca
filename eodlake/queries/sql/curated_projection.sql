WITH $curated
SELECT * EXCLUDE (load_date) FROM curated
